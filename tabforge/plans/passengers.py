"""The passenger-manifest configuration of the generic operators.

Column names of the shipping line's manifests appear only here and in the query
modules that use this preset; the operators themselves take column lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.functions import columns as C

# Clearer names given to raw manifest columns when export files are prepared.
PREPARED_NAMES = {"Pclass": "PassengerClass", "SibSp": "SiblingsSpouses", "Parch": "ParentsChildren"}

KEY = "PassengerId"
LABEL = "Survived"

# Columns of a feature row, in order; absent source columns are skipped.
FEATURE_COLUMNS = [
    "PassengerId", "split", "Survived", "PassengerClass", "Name", "Sex", "Age", "Fare",
    "Cabin", "Embarked", "Title", "HasCabin", "FamilySize", "voyage_id", "recorded_at",
]

# Model inputs and their encoding branches, in vector order.
MODEL_INPUTS = ["Cabin", "Age", "Fare", "HasCabin", "FamilySize", "Embarked", "Sex",
                "PassengerClass", "Title"]
BOOLEAN_INPUTS = ["HasCabin"]
NUMERIC_INPUTS = ["Age", "FamilySize", "Fare", "PassengerClass"]
CATEGORICAL_INPUTS = ["Cabin", "Embarked", "FamilySize", "PassengerClass", "Sex", "Title"]

# Penalised logistic regression: C scales the summed log loss; l1_ratio mixes L1 into L2.
REG_C = 0.5411131656689274
L1_RATIO = 9.201260840313956e-08

# Seeds of the repeatable train/validation/test split and of the explanation samples.
SPLIT_SEED = 1
SAMPLE_SEED = 427624929
SAMPLE_SIZE = 100

# Raw feature columns whose contributions explanations report.
PLAYERS = ["PassengerClass", "Name", "Sex", "Age", "Fare", "Cabin", "Embarked", "Title",
           "HasCabin", "FamilySize"]

# Titles the recoding knows, before recoding.
KNOWN_TITLES = ["Mr", "Mrs", "Miss", "Master", "Mlle", "Mme", "Ms", "Lady", "Dona", "Countess",
                "Dr", "Major", "Capt", "Sir", "Don", "Jonkheer", "Col", "Rev"]

TRAIN_HEADER = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
SCORE_HEADER = "PassengerId,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"


def distinct_records(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per record, restricted to ``columns`` (plus the key) when given.

    Rows equal in PassengerId are exact copies, so a distinct over the key and any
    other columns keeps one row per record. Projecting first means the scan reads and
    the shuffle carries only those columns; the distinct plans as a hash aggregation
    with a map-side partial step, which collapses copies before the shuffle, and the
    key in the hash spreads a hot sailing's records over all tasks.
    """
    if columns is not None:
        df = df.select(KEY, *[c for c in columns if c != KEY])
    return df.distinct()


def add_features(df: DataFrame, split: str | None = None) -> DataFrame:
    """Derive the model's feature columns from raw or prepared manifest rows.

    Title is the recoded honorific, HasCabin whether a cabin is recorded ('' counts),
    FamilySize siblings/spouses plus parents/children. Ticket and the two relative
    counts are dropped; PassengerId travels along as the row key.
    """
    df = C.rename_columns(df, PREPARED_NAMES)
    sibsp, parch = "SiblingsSpouses", "ParentsChildren"
    derived = {
        "Title": C.recode_column(C.extract_title("Name"), C.TITLE_RECODINGS),
        "HasCabin": C.presence_flag("Cabin"),
        "FamilySize": C.sum_columns(sibsp, parch),
    }
    if split is not None:
        derived["split"] = F.lit(split)
    if LABEL not in df.columns:
        derived[LABEL] = F.lit(None).cast("int")
    df = C.derive_columns(df, derived)
    return df.select(*[c for c in FEATURE_COLUMNS if c in df.columns])


def feature_rows(train: DataFrame | None = None, score: DataFrame | None = None) -> DataFrame:
    """Feature rows of the labelled and/or scoring manifests, with their split name."""
    parts = []
    if train is not None:
        parts.append(add_features(train, "train"))
    if score is not None:
        parts.append(add_features(score, "score"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
