"""Small input tables that cover edge cases.

All names, tickets and file lines are synthetic, including the corrupted ones.
"""

import math
import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

PASSENGER_SCHEMA = pa.schema(
    {
        "passenger_id": pa.int64(),
        "survived": pa.int32(),
        "pclass": pa.int32(),
        "full_name": pa.string(),
        "sex": pa.string(),
        "age": pa.float64(),
        "sibsp": pa.int32(),
        "parch": pa.int32(),
        "ticket": pa.string(),
        "fare": pa.float64(),
        "cabin": pa.string(),
        "embarked": pa.string(),
    }
)

SURNAMES = [
    *(
        "Ash",
        "ASH",
        "Ash ",
        " Birch",
        "O'Dell-Fox",
        "ODellFox",
        "Cole (senior)",
        "",
        "...",
    ),
    *("Ren\u00e9", "Rene\u0301", "\u00a0Elm\u3000", "Elm"),
    *("\U00020bb7\u7530", "\uff21sh", "Two\nLines"),
    *(f"Family{n}" for n in range(40)),
]
TITLES = [
    *("Mr", "Mr", "Mrs", "Mrs", "Miss", "Miss", "Master", "Master"),
    *("Dr", "Ms", "the Countess", "MR", "Se\u00f1ora", "Don\u0303a"),
]
NAME_TEMPLATES = [
    *["{surname}, {title}. Ida"] * 10,
    '{surname}, {title}. Ned (Ida Roe) "Nid"',
    "{surname}, {title}. Tom, the younger",
    "{surname},\u00a0{title}. Eve",
    "{surname},  {title}. Eve",
    "{surname},{title}. Una, {title}",
    "{surname}, {title}",
    "{surname}, ",
    "Joy {surname}",
    "{surname}, {title}. " + "Long " * 500,
]
CABINS = [
    *[None] * 20,
    *(
        "",
        " ",
        "T",
        "T1",
        "c10",
        " C10",
        "C10",
        "C10 C12",
        "M1",
        "\U00020bb71",
        "\uff211",
    ),
    *(f"{deck}{n}" for deck in "ABDEFG" for n in (9, 10)),
]

TRAIN_HEADER = (
    "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
)
TRAIN_LINES = {
    TRAIN_HEADER: "header",
    '1,0,3,"Ash, Mr. Ned",male,22,1,0,A/5,7.25,,S': "ok",
    '2,1,1,"Birch, Miss. Eve ""Evie""",female,,0,0,T2,,"",': "ok",
    '"3","01","2",  Cole ,male,"0.5",0,0,"T,3",0,C1 C2, ': "ok",
    '9223372036854775807,1,2147483647,"""",x,1,0,0,",",1,,': "ok",
    '1,1,3,"Ash, Mr. Ned",male,,1,0,A/5,7.5,,Q': "ok",
    '4,0,3,"' + 'Long, ""name"" ' * 3000 + '",male,1,0,0,T,1,,S': "ok",
    "": "blank",
    " ": "malformed",
    "PassengerId,": "header",
    '5,0,3,"Ash, M': "malformed",
    "5,0,3,Ash, Mr. Ned,male,22,1,0,T,7,,S": "malformed",
    '5,0,3,Ash "Ned",male,22,1,0,T,7,,S': "malformed",
    '5,0,3,"Ash" ,male,22,1,0,T,7,,S': "malformed",
    "5,0,3,Ash,male,22,1,0,T,7,": "malformed",
    ",9,3,Ash,male,x,1,0,T,7,,S": "missing",
    '5,0,3,Ash,male,22,1,0,"",7,,S': "missing",
    "5,,3,Ash,male,22,1,0,T,7,,S": "missing",
    "9223372036854775808,0,3,Ash,male,22,1,0,T,7,,S": "bad_number",
    "5,0,2147483648,Ash,male,22,1,0,T,7,,S": "bad_number",
    "5,-1,3,Ash,male,22,1,0,T,7,,S": "bad_number",
    "5,9,3,Ash,male,22, 1,0,T,7,,S": "bad_number",
    "5,0,3,Ash,male,22.,1,0,T,7,,S": "bad_number",
    "5,0,3,Ash,male,.5,1,0,T,7,,S": "bad_number",
    "5,0,3,Ash,male,NaN,1,0,T,7,,S": "bad_number",
    "5,0,3,Ash,male,22,1,0,T,1e3,,S": "bad_number",
    '5,0,3,Ash,male,22,1,0,T,"12,75",,S': "bad_number",
    "5,0,\u0663,Ash,male,22,1,0,T,7,,S": "bad_number",
    "5,2,3,Ash,male,22,1,0,T,7,,S": "bad_label",
}
TEST_LINES = {
    TRAIN_HEADER.replace("Survived,", ""): "header",
    '2,2,"Birch, Miss. Eve",female,9,0,1,T2,14,,X': "ok",
    '11,1,"Gum, Master. Leo",male,2,1,1,T1,,C10,S': "ok",
    '12,1,1,"Gum, Mr. Al",male,2,1,1,T1,,C10,S': "malformed",
}
# Each entry is (file name, export day, lines).
MANIFEST_FILES = [
    ("train_a.csv", 2, list(TRAIN_LINES)),
    ("test_a.csv", 2, list(TEST_LINES)),
    ("test_b.csv", 1, ['"broken header', "11,3,Old,male,3,0,0,T0,1,,C"]),
    (
        "other.csv",
        3,
        ['a,"b,c",,d', '-1,"-2.5",,1234567890123456789', '"7",3,,1', "1,2"],
    ),
    ("train_only_header.csv", 3, [TRAIN_HEADER]),
]


def make_passengers(count: int = 330) -> pa.Table:
    """Generate passengers with a skewed ticket key: about a third share one ticket.

    Age is missing for every first-class woman.
    """
    choose = random.Random(7).choice
    rows = []
    for n in range(count):
        pclass = choose([1, 2, 3, 3])
        sex = choose(["male", "female"])
        missing = choose([None, math.nan])
        rows.append(
            {
                "passenger_id": (n * 7919) % 1009 + choose([0, 2**33, 2**60]),
                "survived": choose([0, 1, int(sex == "female")]),
                "pclass": pclass,
                "full_name": choose(NAME_TEMPLATES).format(
                    surname=choose(SURNAMES), title=choose(TITLES)
                ),
                "sex": sex,
                "age": (
                    missing
                    if (sex, pclass) == ("female", 1)
                    else choose([missing, 0.42, 16.0, 18.0, 18.5, 24.0, 24.0, n / 5])
                ),
                "sibsp": choose([0, 0, 0, 1, 2, 10]),
                "parch": choose([0, 0, 0, 1, 4]) if n < count - 1 else 9,
                "ticket": choose(
                    ["BLOCK", choose(["block", "9", "10", ""]), f"T{n % 120}"]
                ),
                "fare": choose(
                    [missing, 0.0, 7.1, 7.1, 7.1, n * 0.37, 8 + n * 1e-9, 512.3292]
                ),
                "cabin": choose(CABINS),
                "embarked": (
                    choose([None, "", "C", "Q", "S", "S"]) if n < count - 1 else "X"
                ),
            }
        )
    return pa.Table.from_pylist(rows, PASSENGER_SCHEMA)


def make_outcome_register(passengers: pa.Table) -> pa.Table:
    choose = random.Random(8).choice
    rows = [{"full_name": None, "age": None, "survived": 1}]
    for passenger in passengers.to_pylist():
        for _ in range(choose([0, 1, 1, 2, 3])):
            has_age = passenger["age"] is not None and not math.isnan(passenger["age"])
            rows.append(
                {
                    "full_name": passenger["full_name"],
                    "age": passenger["age"] if has_age else choose([None, math.nan]),
                    "survived": choose([None, 0, *[passenger["survived"]] * 4]),
                }
            )
    return pa.Table.from_pylist(rows, passengers.select(list(rows[0])).schema)


def manifest_lines() -> pa.Table:
    rows = [
        {
            "file_name": file_name,
            "line_no": line_no,
            "line_text": text,
            "exported_at": datetime(2024, 3, day, tzinfo=UTC),
            "received_at": datetime(2024, 3, 20 - day, tzinfo=UTC),
        }
        for file_name, day, lines in MANIFEST_FILES
        for line_no, text in enumerate(lines, 1)
    ]
    return pa.Table.from_pylist(rows + rows[::3])


def fold_scores(train: pa.Table, test: pa.Table) -> pa.Table:
    """Generate scores with ties, missing values, duplicate rows and unknown IDs.

    The validation set of fold 5 contains only survivors.
    """
    rng = random.Random(9)
    rows = []
    for passenger in [*train.to_pylist(), *test.to_pylist(), {"passenger_id": -5}]:
        valid_fold = rng.randint(1, 5 if passenger.get("survived") else 4)
        for fold in range(1, 6):
            split = (
                "test"
                if "survived" not in passenger
                else "valid" if fold == valid_fold else "fit"
            )
            score = rng.choice(
                [None, math.nan, math.nan, 0.0, 0.3, 0.5, 0.7, 1.0, rng.random()]
            )
            rows.append((passenger["passenger_id"], fold, split, score))
    schema = pa.schema(
        {
            "passenger_id": "int64",
            "fold": "int32",
            "scored_as": "string",
            "score": "float64",
        }
    )
    return pa.table(list(zip(*rows, *rows[::7])), schema=schema)


def feature_matrix(passengers: pa.Table) -> pa.Table:
    """Generate random features, with constant, missing, duplicate, binary and large-mean columns."""
    rng = random.Random(10)
    labels = [
        label if n % 4 else None
        for n, label in enumerate(passengers["survived"].to_pylist())
    ]
    features = {
        f"f{n:02d}": [rng.gauss((label or 0) * n / 12, 1 + n / 10) for label in labels]
        for n in range(1, 25)
    }
    features["f02"] = [
        rng.choice([None, math.nan, value, value]) for value in features["f02"]
    ]
    features["f05"] = [0.1] * len(labels)
    features["f06"] = [3.0 if label is None else math.nan for label in labels]
    features["f07"] = [rng.choice([0.0, 1.0]) for _ in labels]
    features["f08"] = [1e4 + value for value in features["f08"]]
    features["f24"] = features["f03"]
    base_cols = {
        "passenger_id": passengers["passenger_id"],
        "survived": pa.array(labels, pa.int32()),
    }
    return pa.table(base_cols | features)


def make_edge_case_tables() -> dict[str, pa.Table]:
    passengers = make_passengers()
    train = passengers[:220]
    test = passengers[220:].drop_columns("survived")
    return {
        "passengers_train": train,
        "passengers_test": test,
        "outcome_register": make_outcome_register(passengers[200:]),
        "manifest_lines": manifest_lines(),
        "fold_scores": fold_scores(train, test),
        "feature_matrix": feature_matrix(passengers),
    }


def write_edge_case_tables(data_dir: Path, **overrides: pa.Table) -> str:
    data_dir.mkdir(exist_ok=True)
    for name, table in (make_edge_case_tables() | overrides).items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
