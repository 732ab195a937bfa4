"""Feature engineering recipes for the passenger jobs, and their shared stages."""

from muster.models.imputation import ForestImputer
from muster.passengers.steps import (
    CabinToDeck,
    DeckFeatures,
    FamilyFeatures,
    NameFeatures,
    PooledNameFeatures,
)
from muster.passengers.vocabulary import DEFAULT_PORT, NO_GROUP
from muster.sources.tables import ID, LABEL
from muster.stages.binning import EqualFrequencyBinner, QuantileBinner
from muster.stages.encoding import (
    MAX_LEVELS,
    FrequencyEncoder,
    LevelEncoder,
    OneHotEncoder,
    RareLevelCollapser,
)
from muster.stages.imputation import (
    CohortMedianImputer,
    ConstantImputer,
    NumericConstantImputer,
    GroupMedianImputer,
)
from muster.stages.isomap import Isomap
from muster.stages.projection import PrincipalComponents, SingularDirections
from muster.stages.recipe import CHECKPOINT, Recipe, Stage
from muster.stages.scaling import Standardiser
from muster.stages.selection import BestFeatureSelector, ColumnDropper
from muster.stages.target_encoding import (
    BlendRates,
    GroupOutcomeEncoder,
    SharedKeyEncoder,
)

NON_FEATURE_COLUMNS = (ID, LABEL)

N_COMPONENTS = 15
REDUCERS = ("pca", "svd", "isomap", "none")

# Number of equal-frequency bins per numeric column in the pooled recipe.
POOLED_BINS = {"fare": 13, "age": 10}

# Groups to target-encode, as a mapping of output column prefix to grouping key.
OUTCOME_GROUPS = {"surname": "last_name", "ticket": "ticket", "cabin": "cabin"}


def port_imputer() -> ConstantImputer:
    """Impute missing embarkation ports with the most common port."""
    return ConstantImputer("embarked", DEFAULT_PORT)


def fare_imputer(
    rank_error: float | None = None, keep_count: bool = False
) -> GroupMedianImputer:
    """Impute the median fare by class and family composition, as a fare covers a whole ticket."""
    return GroupMedianImputer(
        "fare", ["pclass", "parch", "sibsp"], ID, rank_error, keep_count
    )


def solo_fare_imputer() -> CohortMedianImputer:
    """Impute the median fare of solo third-class passengers, the most common segment."""
    return CohortMedianImputer("fare", "pclass = 3 AND parch = 0 AND sibsp = 0")


def age_by_group_imputer() -> GroupMedianImputer:
    """Impute the median age by sex and class."""
    return GroupMedianImputer("age", ["sex", "pclass"], ID)


def age_by_forest_imputer(n_trees: int) -> ForestImputer:
    """Predict missing ages from family composition, class, fare and sex. Requires `FamilyFeatures`."""
    return ForestImputer(
        "age", ["sibsp", "parch", "pclass", "fare", "is_male"], ID, n_trees
    )


def surname_collapser() -> RareLevelCollapser:
    """Count surnames and collapse those that occur once into one level. Requires `NameFeatures`."""
    return RareLevelCollapser("last_name", NO_GROUP, ID)


def outcome_encoder(group: str, fold: str | None = None) -> GroupOutcomeEncoder:
    """Target-encode one of the `OUTCOME_GROUPS`. Requires `NameFeatures` and `FamilyFeatures`."""
    keys = [OUTCOME_GROUPS[group]]
    return GroupOutcomeEncoder(keys, group, LABEL, "is_woman_or_boy", ID, fold=fold)


def shared_key_stages() -> list[Stage]:
    """Encode and blend family and ticket survival rates. Requires pooled name and family features."""
    return [
        SharedKeyEncoder("family", LABEL, ID, plural="family_size"),
        SharedKeyEncoder("ticket", LABEL, ID),
        BlendRates(["family", "ticket"], "survival"),
    ]


def reducer_stages(reducer: str) -> list[Stage]:
    """Return the stages that reduce the features to 15 components, or no stages for "none"."""
    if reducer not in REDUCERS:
        raise ValueError(
            f"The reducer must be one of {', '.join(REDUCERS)}, not {reducer}."
        )
    return {
        "pca": [PrincipalComponents(N_COMPONENTS, NON_FEATURE_COLUMNS)],
        "svd": [SingularDirections(N_COMPONENTS, NON_FEATURE_COLUMNS)],
        "isomap": [Isomap(N_COMPONENTS, ID, NON_FEATURE_COLUMNS)],
        "none": [],
    }[reducer]


def matrix_stages(reducer: str = "pca") -> list[Stage]:
    """Return the scaling, imputation, feature selection and dimensionality reduction stages.

    Feature selection keeps the top 20 numeric features and all encoded categorical features.
    """
    return [
        Standardiser(NON_FEATURE_COLUMNS),
        NumericConstantImputer(-1, NON_FEATURE_COLUMNS),
        BestFeatureSelector(LABEL, 20, NON_FEATURE_COLUMNS),
        *reducer_stages(reducer),
    ]


def boosted_recipe(age_trees: int, reducer: str = "pca") -> Recipe:
    """Build the recipe that transforms raw training passengers into features for the boosted trees.

    The id and label are retained but never used as features. Columns absent at fit time pass
    through the fitted recipe unchanged. Categorical columns with over 20 levels are not encoded.
    """
    categorical_cols = [
        "title",
        "title_group",
        "pclass",
        "sex",
        "embarked",
        "deck_letter",
        "deck_group",
    ]
    return Recipe(
        [
            NameFeatures(),
            FamilyFeatures(),
            DeckFeatures(),
            port_imputer(),
            [
                surname_collapser(),
                *map(outcome_encoder, OUTCOME_GROUPS),
                fare_imputer(),
                LevelEncoder(categorical_cols, strict=False),
                LevelEncoder(["size_band"], suffix=""),
            ],
            ColumnDropper(drop_text=True),
            CHECKPOINT,
            [QuantileBinner(["fare"]), age_by_forest_imputer(age_trees)],
            ColumnDropper(["is_male"]),
            CHECKPOINT,
            [LevelEncoder(["fare_bin"]), QuantileBinner(["age"])],
            *matrix_stages(reducer),
        ]
    )


def pooled_cleaning_stages() -> list[Stage]:
    """Return independent stages that impute age, fare and port, and replace cabin with deck."""
    return [
        age_by_group_imputer(),
        solo_fare_imputer(),
        port_imputer(),
        CabinToDeck(),
    ]


def pooled_recipe(max_levels: int = MAX_LEVELS) -> Recipe:
    """Build the recipe that transforms the union of train and test into forest ensemble features.

    Every categorical level is one-hot encoded, and a column with more than `max_levels` levels
    raises an error. Tickets not seen at fit time get a frequency of 1.
    """
    categorical_cols = ["pclass", "sex", "deck", "embarked", "title_group", "band_name"]
    redundant_cols = [
        "median_age",
        "sibsp",
        "parch",
        "size_band",
        "is_male",
        "is_woman_or_boy",
    ]
    return Recipe(
        [
            PooledNameFeatures(),
            FamilyFeatures(),
            [
                *pooled_cleaning_stages(),
                FrequencyEncoder("ticket", "ticket_frequency", ID),
                *shared_key_stages(),
            ],
            ConstantImputer("ticket_frequency", 1),
            ColumnDropper(
                redundant_cols,
                "^family_|^ticket_(rate|known)",
                keep=["split", *categorical_cols],
            ),
            CHECKPOINT,
            [
                EqualFrequencyBinner(POOLED_BINS),
                OneHotEncoder(categorical_cols, max_levels),
            ],
            ColumnDropper(list(POOLED_BINS), drop_text=False),
            Standardiser(NON_FEATURE_COLUMNS, population=True),
        ]
    )
