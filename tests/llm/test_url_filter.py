import re

import pytest
from muster.llm.url_filter import UrlRule
from tests.support import values

# All URLs in this module are synthetic test data.
RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("allow", "example.com", "/tie"),
    UrlRule("block", "example.com", "/tie"),
]


def test_url_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="allow or block"):
        UrlRule("deny", "example.org")
