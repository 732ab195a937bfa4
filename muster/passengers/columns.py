"""Column expressions for passenger tables."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit

from muster.functions import names
from muster.functions.categories import band, flag, map_to_groups
from muster.passengers import vocabulary


def title() -> Column:
    """Extract the title between the surname and the given names."""
    return names.honorific(col("full_name"))


def recipe_title_group(title: Column) -> Column:
    """Map a title to 'woman' or 'boy', defaulting to 'man'."""
    return map_to_groups(title, vocabulary.RECIPE_TITLES, "man")


def rule_title_group(title: Column) -> Column:
    """Map a title to 'man' or 'boy', defaulting to 'woman'."""
    return map_to_groups(title, vocabulary.RULE_TITLES, "woman")


def pooled_title_group(title: Column) -> Column:
    """Map women's titles to one group and titles of rank to another, leaving the rest unchanged."""
    return map_to_groups(title, vocabulary.POOLED_TITLES)


def family_size() -> Column:
    """Return the number of family members aboard, including the passenger."""
    return expr("sibsp + parch + 1")


def family_band_name() -> Column:
    """Bin family size into Alone, Small, Medium or Large."""
    return band(family_size(), vocabulary.FAMILY_BANDS, vocabulary.LARGE_FAMILY)


def family_band_number() -> Column:
    """Bin family size into an ordinal from 1 (Alone) to 4 (Large)."""
    numbered_bands = dict(enumerate(vocabulary.FAMILY_BANDS.values(), 1))
    return band(family_size(), numbered_bands, len(numbered_bands) + 1)


def is_male() -> Column:
    """Return 1 for male passengers, else 0."""
    return flag(col("sex") == "male")


def is_married() -> Column:
    """Return 1 if the title is Mrs, else 0."""
    return flag(title() == "Mrs")


def is_woman_or_boy() -> Column:
    """Return 1 for female passengers and boys (title Master), who had lifeboat priority, else 0."""
    return flag((col("sex") == "female") | (title() == "Master"))


def cabin_initial() -> Column:
    """Return the first character of the cabin, or an empty string if the cabin is missing."""
    return expr("left(coalesce(cabin, ''), 1)")


def deck_letter() -> Column:
    """Return the cabin's initial, with deck T mapped to A."""
    return map_to_groups(cabin_initial(), vocabulary.DECK_ALIASES)


def deck_group() -> Column:
    """Map the deck to ABC, DE or FG, defaulting to M for other decks and missing cabins."""
    return map_to_groups(deck_letter(), vocabulary.DECK_GROUPS, vocabulary.NO_DECK)


def fill_missing_deck(deck: Column) -> Column:
    """Replace an empty deck letter with M."""
    return map_to_groups(deck, {vocabulary.NO_DECK: [""]})


def fill_missing_group(group: Column | str) -> Column:
    """Replace a null group name with the `NO_GROUP` placeholder used in reports."""
    return coalesce(group, lit(vocabulary.NO_GROUP))
