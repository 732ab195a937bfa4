"""Synthetic training data for the default secret tagger.

Real credentials cannot be shipped, so all values are randomly generated in common formats. They
are embedded in prose and configuration files alongside similar-looking hard negatives.
"""

import random
import re
import string
from collections.abc import Iterator

# In a template, `{x8}` expands to 8 random characters from alphabet x, and `{x8-20}` to 8 to 20.
_ALPHABETS = {
    "a": string.ascii_lowercase,
    "b": string.ascii_letters + string.digits + "+/",
    "d": string.digits,
    "h": "0123456789abcdef",
    "H": "0123456789ABCDEF",
    "m": string.ascii_letters + string.digits,
    "u": string.ascii_letters + string.digits + "-_",
    "U": string.ascii_uppercase + string.digits,
}
# Formats that identify a secret regardless of context.
_PREFIXED_SECRET_TEMPLATES = (
    """ghp_{m36} glpat-{u20} xoxb-{d12}-{d12}-{m24} sk_live_{m24} sk-{m32-48}
    hf_{m34} npm_{m36} AIza{u35} AKIA{U16} ASIA{U16} SG.{u22}.{u43} eyJ{m17-33}.eyJ{m30-90}.{u43}
    {h32-64} {H32-64} {m28-48}""".split()
)
# Formats that count as secrets only in context, such as after a credential key name.
_GENERIC_SECRET_TEMPLATES = (
    """{m10-24} {b40} {b22}== {u20-43} {h16-30} {U16-32} {word}{d2-4}{Word}
    {h8}-{h4}-{h4}-{h4}-{h12}""".split()
)
_SECRET_NAMES = """password passwd pwd passphrase secret client_secret token auth_token api_key
    apiKey access_key private_key secret_key credentials DB_PASSWORD SECRET_KEY API_TOKEN""".split()
_NON_SECRET_NAMES = """name user host port path url id request_id version timeout color email region
    level enabled title max_tokens password_length key_count {word} {word}_{word}""".split()
# Non-secret strings that resemble secrets because they contain digits, mixed case or separators.
_HARD_NEGATIVE_TEMPLATES = """{d1-4} {d5-19} {d16} {d1-3}.{d1-3}.{d1-3}.{d1-3} {d1}.{d1-2} v{d1}.{d1-2}.{d1-2}
    {d4}-{d2}-{d2} {d2}:{d2}:{d2} +{d1-2} ({d3}) {d3}-{d4} #{h6} {h7}
    {word}.{d2}@{word}{d1}.{word}.com {word}@{word}.org
    https://{word}.{word}.net/{word}/{d3-6}?{word}={d1-2} /{word}/{word}/{word}.{a3}
    {word}{Word}{Word} {Word}{Word}{Word}{Word} {word}_{word}_{word} {WORD}_{WORD} {word}{d1-3}
    {WORD}-{WORD} {word}-{word} {h8}-{h4}-{h4}-{h4}-{h12} {a16-30} {word}{word}{word}é""".split()
_PLACEHOLDERS = (
    "null None true false ${{WORD}_{WORD}} <{word}> os.environ {word}.{word}()".split()
)
_ASSIGNMENT_TEMPLATES = (
    "%s = %s",
    "%s=%s",
    "%s: %s",
    '%s = "%s"',
    '"%s": "%s",',
    "%s='%s'",
)
_CONTEXT_TEMPLATES = (
    "Authorization: Bearer %s",
    "Authorization: Basic %s",
    "the password is %s",
    "--token %s",
    "{word}://{word}:%s@{word}.{word}.com",
)
_TEMPLATE_FIELD_RE = re.compile(r"\{(word|Word|WORD)\}|\{([a-zA-Z])(\d+)(?:-(\d+))?\}")
_SPAN_MARKER = "\0"


def generate_synthetic_examples(
    n: int = 3000, seed: int = 0
) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Yield `n` short texts, each with the `(start, end)` spans of its secrets (end exclusive)."""
    rng = random.Random(seed)
    for _ in range(n):
        template = _generate_prose(rng) if rng.random() < 0.7 else _generate_config(rng)
        parts = _TEMPLATE_FIELD_RE.sub(
            lambda field: _render_field(rng, field), template
        ).split(_SPAN_MARKER)
        offsets = [len("".join(parts[:i])) for i in range(1, len(parts))]
        yield "".join(parts), list(zip(offsets[::2], offsets[1::2]))


def _generate_prose(rng: random.Random) -> str:
    words = ["{word}"] * 8 + ["{Word}"] if rng.random() < 0.9 else ["{WORD}"]
    separators = (
        [" "] * 12 + [", ", ". ", ".\n", ": "]
        if rng.random() < 0.9
        else ["! ", "? ", " - "]
    )
    pools = (words, _HARD_NEGATIVE_TEMPLATES, _SECRET_NAMES, None)
    parts = []
    for pool in rng.choices(pools, [86, 7, 3, 4], k=rng.randint(1, 36)):
        parts += [
            rng.choice(pool) if pool else _generate_secret_statement(rng),
            rng.choice(separators),
        ]
    return "".join(parts[: rng.choice([-1, None])])


def _generate_config(rng: random.Random) -> str:
    def generate_setting() -> str:
        value = rng.choice(
            rng.choice([_HARD_NEGATIVE_TEMPLATES, _PLACEHOLDERS, ["{word}"]])
        )
        return rng.choice(_ASSIGNMENT_TEMPLATES) % (
            rng.choice(_NON_SECRET_NAMES),
            value,
        )

    n_lines = rng.randint(1, 7)
    return "\n".join(
        _generate_secret_statement(rng) if rng.random() < 0.35 else generate_setting()
        for _ in range(n_lines)
    )


def _generate_secret_statement(rng: random.Random) -> str:
    """Generate a secret wrapped in span markers with optional context, or a placeholder assignment."""
    draw = rng.random()
    if draw < 0.25:
        return _SPAN_MARKER + rng.choice(_PREFIXED_SECRET_TEMPLATES) + _SPAN_MARKER
    secret = (
        _SPAN_MARKER
        + rng.choice(
            rng.choice([_PREFIXED_SECRET_TEMPLATES, _GENERIC_SECRET_TEMPLATES])
        )
        + _SPAN_MARKER
    )
    if draw < 0.45:
        return rng.choice(_CONTEXT_TEMPLATES) % secret
    value = secret if draw < 0.88 else rng.choice(_PLACEHOLDERS)
    return rng.choice(_ASSIGNMENT_TEMPLATES) % (rng.choice(_SECRET_NAMES), value)


def _render_field(rng: random.Random, field: re.Match) -> str:
    case, alphabet, min_length, max_length = field.groups()
    if not case:
        length = rng.randint(int(min_length), int(max_length or min_length))
        return "".join(rng.choices(_ALPHABETS[alphabet], k=length))
    letters = "bcdfghklmnprrssttw", "aaeeeiioou" + "éüñ" * (rng.random() < 0.3)
    start = rng.randrange(2)
    length = 1 + int(rng.gammavariate(2, 2.5))
    word = "".join(rng.choice(letters[i % 2]) for i in range(start, start + length))
    return {"word": word, "Word": word.capitalize(), "WORD": word.upper()}[case]
