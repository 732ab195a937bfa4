"""Synthetic tables small enough to compute every expected result by hand."""

import math
from pathlib import Path

from muster.sources.tables import (
    Table,
)
from tests.awkward_tables import TRAIN_HEADER

PASSENGERS = [
    (1, 0, 1, "Ash, Mr. Ned", "male", 40, 1, 1, "T1", 80, "C10", "S"),
    (2, 1, 1, "Ash, Mrs. Ned (Ida Roe)", "female", 38, 1, 1, "T1", 90, "C10", "S"),
    (3, 1, 1, "Ash, Master. Tom", "male", 4, 1, 1, "T1", None, "C10 C12", "S"),
    (4, 0, 3, "Birch, Mrs. Una", "female", 30, 0, 1, "T2", 10, None, "Q"),
    (5, 0, 3, 'Birch, Miss. Eve "Evie"', "female", None, 0, 1, "T2", 14, None, "Q"),
    (6, 1, 1, "Cole, the Countess. of Dale", "female", 33, 0, 0, "T3", 100, "B5", None),
    (7, 0, 1, "O'Dell-Fox, Dr. Sam", "male", math.nan, 0, 0, "T4", 40, "T", "C"),
    (8, 1, 2, "Elm, Ms. Joy", "female", 18, 0, 0, "T5", 20, "F2", "S"),
    (9, 0, 3, "Fir, Mr. Abe", "male", 22, 4, 1, "T6", 8, None, "S"),
    (10, 1, 3, "Fir, Mr. Ben", "male", 24, 6, 2, "T6", 8, None, "S"),
    (11, None, 1, "Ash, Master. Leo", "male", 2, 1, 1, "T1", math.nan, "C10", "S"),
    (12, None, 3, "Gum, Miss. Ada", "female", 9, 0, 1, "T2", 14, None, "X"),
    (13, None, 2, "Holt, Dona. Ana", "female", 39, 3, 3, "T9", None, "D1", "C"),
]
OUTCOMES = [
    ("Ash, Master. Leo", 2, 1),
    ("Gum, Miss. Ada", 9, 0),
    ("Holt, Dona. Ana", 39, 1),
]
RAW_MANIFEST_LINES = [
    TRAIN_HEADER,
    '21,1,2,"Ivy, Mrs. Jo",female,31.5,0,0,T7,12,,S',
    "22,2,3,Jay,male,,0,0,77,7,,S",
    "",
    "23,0",
]
VALIDATION_SCORES = [
    (2, 0.9),
    (3, 0.5),
    (1, 0.5),
    (4, 0.1),
    (4, 0.1),
    (5, math.nan),
    (99, 0.3),
]
TEST_SCORES = [(11, 1, "test", 0.7), (12, 1, "test", 0.0), (13, 2, "test", 0.4)]
# Each row is (ID, label, f01, f02, f24). All other features are constant.
FEATURE_ROWS = [
    (1, 0, 1, 1, 6),
    (2, 0, 1, -1, 6),
    (3, 1, 3, 1, 2),
    (4, 1, 3, -1, 2),
    (5, None, 4, 0, None),
]
