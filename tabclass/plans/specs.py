"""Column roles of the two data sets the jobs model.

These lists fix which columns play which part: the outcome, the accepted
outcome values, the model inputs and the columns imputed. They are data, not
logic, and every job reads them from here.
"""

from __future__ import annotations

from dataclasses import dataclass

# Outcome values a retention row must hold exactly to be modelled; the first is the positive class.
RETENTION_POSITIVE = "RETAINED"
RETENTION_ACCEPTED = ["RETAINED", "IN YEAR WITHDRAW", "BETWEEN SY WITHDRAW"]

# The 22 inputs of the tuned retention model, in feature-vector order:
# three one-hot code columns, one indexed string column, then 18 numeric columns.
RETENTION_ONE_HOT = ["gradelevel", "family_size", "free_reduced_lunch_group"]
RETENTION_INDEXED = ["special_education"]
RETENTION_NUMERIC = [
    "income",
    "min_math_unit_score", "avg_math_unit_score", "max_math_unit_score", "std_math_unit_score",
    "math_unit_n_1_ace", "math_unit_n_1_mastery", "math_unit_n_1_nomastery",
    "n_software_call", "n_hardware_call", "n_material_call",
    "avg_lesson_ontrack_status1", "std_lesson_ontrack_status1",
    "avg_lesson_ontrack_status2", "std_lesson_ontrack_status2",
    "num_active_con", "days_reg_recvd_school_start", "days_enroll_apv_school_start",
]
RETENTION_INPUTS = RETENTION_ONE_HOT + RETENTION_INDEXED + RETENTION_NUMERIC

# The eleven columns the model comparison imputes with means, in order.
RETENTION_IMPUTED = [
    "family_size", "income", "free_reduced_lunch_group",
    "min_math_unit_score", "avg_math_unit_score", "max_math_unit_score", "std_math_unit_score",
    "math_unit_n_1_ace", "math_unit_n_1_mastery", "math_unit_n_1_nomastery",
    "n_software_call",
]
# The five features of the comparison models, in order.
RETENTION_LINEAR_FEATURES = [
    "income", "min_math_unit_score", "avg_math_unit_score", "max_math_unit_score",
    "std_math_unit_score",
]
# Identifying columns of a student-year row.
RETENTION_ROW_ID = ["studentid", "label_school_year", "extracted_at"]
RETENTION_KEY = ["studentid", "label_school_year"]
# Numeric columns that identify rather than describe a row.
RETENTION_ID_NUMERIC = ["studentid", "schoolid"]
RETENTION_YEAR_NUMERIC = ["label_school_start_cal_year", "feature_school_start_cal_year"]

# Passenger survival: label, and the six inputs in feature-vector order.
SURVIVAL_LABEL = "Survived"
SURVIVAL_ONE_HOT = ["Pclass"]
SURVIVAL_INDEXED = ["Sex"]
SURVIVAL_NUMERIC = ["Age", "SibSp", "Parch", "Fare"]
SURVIVAL_INPUTS = SURVIVAL_ONE_HOT + SURVIVAL_INDEXED + SURVIVAL_NUMERIC
# The five numeric features of the survival comparison models, in order.
SURVIVAL_LINEAR_FEATURES = ["Pclass", "Age", "SibSp", "Parch", "Fare"]
SURVIVAL_IMPUTED = ["Age", "Fare"]
SURVIVAL_MODEL_COLUMNS = ["PassengerId", "Survived", "Pclass", "Sex", "Age", "SibSp", "Parch", "Fare"]


def frange(start_tenths: int, stop_tenths: int, step_tenths: int, scale: float) -> list[float]:
    """Evenly spaced grid values built from integers, so the ends are always reached."""
    return [round(i * scale, 10) for i in range(start_tenths, stop_tenths + 1, step_tenths)]


# Tuning grids: regParam outermost, elasticNetParam innermost.
RETENTION_REG_GRID = frange(1, 10, 1, 0.01)          # 0.01 .. 0.10 by 0.01
RETENTION_ENET_GRID = frange(1, 9, 1, 0.1)           # 0.1 .. 0.9 by 0.1
SURVIVAL_REG_GRID = frange(1, 10, 1, 0.01)           # 0.01 .. 0.10 by 0.01
SURVIVAL_ENET_GRID = frange(2, 19, 1, 0.05)          # 0.10 .. 0.95 by 0.05


@dataclass(frozen=True)
class ModelSpec:
    """What the tuned workflow needs to know about its table.

    Rows count when ``outcome`` is one of ``accepted``; ``label`` names the
    column that is then 1.0 for ``positive`` and 0.0 otherwise.
    """

    key: str
    label: str
    outcome: str
    accepted: list
    positive: str | int
    one_hot: list[str]
    indexed: list[str]
    numeric: list[str]
    split_seed: int
    train_weight: float
    tune_seed: int
    tune_ratio: float
    reg_grid: list[float]
    enet_grid: list[float]

    @property
    def inputs(self) -> list[str]:
        return self.one_hot + self.indexed + self.numeric


RETENTION_TUNED = ModelSpec(
    key="studentid", label="flag",
    outcome="retained_completed_sy", accepted=RETENTION_ACCEPTED, positive=RETENTION_POSITIVE,
    one_hot=RETENTION_ONE_HOT, indexed=RETENTION_INDEXED, numeric=RETENTION_NUMERIC,
    split_seed=1, train_weight=0.7, tune_seed=2, tune_ratio=0.7,
    reg_grid=RETENTION_REG_GRID, enet_grid=RETENTION_ENET_GRID,
)

SURVIVAL_TUNED = ModelSpec(
    key="PassengerId", label="label", outcome=SURVIVAL_LABEL, accepted=[0, 1], positive=1,
    one_hot=SURVIVAL_ONE_HOT, indexed=SURVIVAL_INDEXED, numeric=SURVIVAL_NUMERIC,
    split_seed=1, train_weight=0.8, tune_seed=2, tune_ratio=0.7,
    reg_grid=SURVIVAL_REG_GRID, enet_grid=SURVIVAL_ENET_GRID,
)


# Fixed schemas of the delivered CSV files: column names in file order and their types.
RETENTION_CSV_COLUMNS = [
    ("studentid", "bigint"), ("schoolid", "bigint"),
    ("label_school_start_cal_year", "int"), ("label_school_year", "string"),
    ("feature_school_start_cal_year", "int"), ("feature_school_year", "string"),
    ("retained_started_sy", "int"), ("retained_completed_sy", "string"),
    ("retained_completed_sy_inc", "int"), ("retained_started_sy_inc", "int"),
    ("retained_funding_sy", "int"), ("retained_funding_sy_inc", "int"),
    ("gradelevel", "int"), ("family_size", "int"),
    ("income", "double"), ("income_annual", "double"),
    ("income_grouped", "string"), ("income_frequency", "string"),
    ("free_reduced_lunch_group", "int"), ("free_reduced_lunch_group_name", "string"),
    ("special_education", "string"),
    ("min_math_unit_score", "double"), ("avg_math_unit_score", "double"),
    ("max_math_unit_score", "double"), ("std_math_unit_score", "double"),
    ("math_unit_n_1_ace", "int"), ("math_unit_n_1_mastery", "int"),
    ("math_unit_n_1_nomastery", "int"),
    ("n_software_call", "int"), ("n_hardware_call", "int"), ("n_material_call", "int"),
    ("avg_lesson_ontrack_status1", "double"), ("std_lesson_ontrack_status1", "double"),
    ("avg_lesson_ontrack_status2", "double"), ("std_lesson_ontrack_status2", "double"),
    ("num_active_con", "int"),
    ("days_reg_recvd_school_start", "int"), ("days_enroll_apv_school_start", "int"),
    ("n_activities_todo", "int"), ("n_activities_done", "int"),
    ("avg_ela_course_grade", "double"), ("avg_math_course_grade", "double"),
    ("avg_science_course_grade", "double"),
]

PASSENGER_CSV_COLUMNS = [
    ("PassengerId", "bigint"), ("Survived", "int"), ("Pclass", "int"), ("Name", "string"),
    ("Sex", "string"), ("Age", "double"), ("SibSp", "int"), ("Parch", "int"),
    ("Ticket", "string"), ("Fare", "double"), ("Cabin", "string"), ("Embarked", "string"),
]
