"""Constants and category mappings for the passenger features."""

# Title groups for the boosted recipe. Unlisted titles map to "man".
RECIPE_TITLES = {
    "woman": ["Miss", "Mrs", "Lady", "Mlle", "the Countess"],
    "boy": ["Master"],
}

# Title groups for the group survival model. Unlisted titles map to "woman".
RULE_TITLES = {
    "man": ["Capt", "Don", "Major", "Col", "Rev", "Dr", "Sir", "Mr", "Jonkheer"],
    "boy": ["Master"],
}

# Title groups for the forest ensemble. Unlisted titles are left unchanged.
POOLED_TITLES = {
    "Miss/Mrs/Ms": ["Miss", "Mrs", "Ms", "Mlle", "Lady", "Mme", "the Countess", "Dona"],
    "Dr/Military/Noble/Clergy": [
        "Dr",
        "Col",
        "Major",
        "Jonkheer",
        "Capt",
        "Sir",
        "Don",
        "Rev",
    ],
}

# Decks grouped by similar class distribution. The rare deck T maps to A, and M means missing.
DECK_ALIASES = {"A": ["T"]}
DECK_GROUPS = {"ABC": ["A", "B", "C"], "DE": ["D", "E"], "FG": ["F", "G"]}
NO_DECK = "M"

# Family size bins as inclusive ranges, and the default bin for all other sizes.
FAMILY_BANDS = {"Alone": (1, 1), "Small": (2, 4), "Medium": (5, 6)}
LARGE_FAMILY = "Large"

# Fill values for a missing embarkation port and a missing group name.
DEFAULT_PORT = "S"
NO_GROUP = "noGroup"
