"""Domain logic for ship passenger data: constants, derived columns, feature recipes and models."""
