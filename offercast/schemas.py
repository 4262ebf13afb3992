"""Column names and table schemas.

A schema is a mapping from column name to Spark type. Columns are always resolved by name.
"""

from collections.abc import Iterable, Mapping

Schema = Mapping[str, str]

LINE_NO = "line_no"
CUSTOMER = "nit_enmascarado"
OBLIGATION = "num_oblig_enmascarado"
ORIGINAL_OBLIGATION = "num_oblig_orig_enmascarado"
CUT_OFF = "fecha_corte"
RESPONSE_MONTH = "fecha_var_rpta_alt"
LABEL = "var_rpta_alt"
MONTH = "year_month"
WINDOW = "window_idx"
PROBABILITY = "probability"
PREDICTION = "prediction"
FILE = "file_id"
FILE_LINE = "file_line"

PROPENSITY = "prob_propension"
EARLY_WARNING = "prob_alrt_temprana"
SELF_CURE = "prob_auto_cura"
PAID = "pago_total"
GENDER = "genero_cli"
AGE = "edad_cli"
HOUSING = "tipo_vivienda"
SEGMENT = "segm"
INCOME = "total_ing"
ASSETS = "tot_activos"
LIABILITIES = "tot_pasivos"
EXPENSES = "egresos_mes"
NET_WORTH = "tot_patrimonio"
PRODUCT = "producto"
BOOKING_SYSTEM = "aplicativo"

PAIR_COLUMNS = (CUSTOMER, OBLIGATION)
# The pair as a join or window key. Spark sorts fastest with the more selective column first.
PAIR_KEY = (OBLIGATION, CUSTOMER)
SNAPSHOT_DATE_COLUMNS = ("year", "month", "ingestion_day")
PROBABILITY_COLUMNS = (PROPENSITY, EARLY_WARNING, SELF_CURE)


def uniform_schema(dtype: str, columns: Iterable[str]) -> dict[str, str]:
    """Build a schema in which every column has type `dtype`."""
    return dict.fromkeys(columns, dtype)


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a Spark DDL string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def lag_column_names(columns: Iterable[str], window_size: int) -> list[str]:
    """Return the lag column names for each column, oldest first. Suffix 0 is the latest value."""
    return [f"{name}_{lag}" for name in columns for lag in reversed(range(window_size))]


ATTRIBUTE_SCHEMA = {
    GENDER: "string",
    AGE: "double",
    "estado_civil": "string",
    HOUSING: "string",
    "num_hijos": "double",
    "personas_dependientes": "double",
    INCOME: "double",
    ASSETS: "double",
    LIABILITIES: "double",
    SEGMENT: "string",
    "region_of": "string",
    EXPENSES: "double",
    NET_WORTH: "double",
}

# Maps each 0/1 flag in the customer profile to the attribute it is derived from.
FLAG_SOURCE_COLUMNS = {
    "tiene_hijos": "num_hijos",
    "tiene_dependientes": "personas_dependientes",
    "tiene_pasivos": LIABILITIES,
}

PROFILE_SCHEMA = {
    **{
        name: dtype
        for name, dtype in ATTRIBUTE_SCHEMA.items()
        if name not in FLAG_SOURCE_COLUMNS.values()
    },
    EXPENSES: "string",
    **uniform_schema("bigint", FLAG_SOURCE_COLUMNS),
}
PRODUCT_SCHEMA = uniform_schema("string", (PRODUCT, BOOKING_SYSTEM))
SUBMISSION_SCHEMA = {"ID": "string", LABEL: "bigint"}

TARGETS = "target_obligations"
SNAPSHOTS = "customer_snapshots"
SCORES = "score_history"
PAYMENTS = "payment_history"
LABELLED = "labelled_obligations"
DELIVERED_FILES = "delivered_files"
RECODE_RULES = "recode_rules"
DENYLIST = "denied_customers"

TABLE_SCHEMAS: dict[str, Schema] = {
    TARGETS: uniform_schema(
        "bigint", (CUSTOMER, ORIGINAL_OBLIGATION, OBLIGATION, RESPONSE_MONTH)
    ),
    SNAPSHOTS: uniform_schema("bigint", (LINE_NO, CUSTOMER, *SNAPSHOT_DATE_COLUMNS))
    | ATTRIBUTE_SCHEMA,
    SCORES: uniform_schema("bigint", (LINE_NO, *PAIR_COLUMNS, CUT_OFF))
    | uniform_schema("double", PROBABILITY_COLUMNS),
    PAYMENTS: uniform_schema("bigint", (LINE_NO, *PAIR_COLUMNS, CUT_OFF))
    | {PAID: "double"},
    LABELLED: {
        **uniform_schema(
            "bigint",
            (LINE_NO, CUSTOMER, ORIGINAL_OBLIGATION, OBLIGATION, RESPONSE_MONTH, LABEL),
        ),
        **PRODUCT_SCHEMA,
    },
    DELIVERED_FILES: {FILE: "bigint", "feed": "string", "content": "string"},
    RECODE_RULES: uniform_schema("string", ("column_name", "raw_value", "clean_value")),
    DENYLIST: {CUSTOMER: "bigint"},
}

FEED_TABLES = (SNAPSHOTS, SCORES, PAYMENTS, LABELLED)
EXTRACT_TABLES = (TARGETS, *FEED_TABLES)
NON_FEATURE_COLUMNS = (
    LINE_NO,
    *PAIR_COLUMNS,
    ORIGINAL_OBLIGATION,
    WINDOW,
    RESPONSE_MONTH,
    LABEL,
)


def content_schema(table: str) -> Schema:
    """Return the schema of a table's delivered files, which omit the line number."""
    return {
        name: dtype for name, dtype in TABLE_SCHEMAS[table].items() if name != LINE_NO
    }


def scoring_schema(window_size: int = 3) -> Schema:
    """Return the scoring schema: customer and obligation keys, window index and features."""
    lag_schema = uniform_schema(
        "double", lag_column_names((*PROBABILITY_COLUMNS, PAID), window_size)
    )
    return (
        uniform_schema("bigint", (*PAIR_COLUMNS, WINDOW))
        | lag_schema
        | PROFILE_SCHEMA
        | PRODUCT_SCHEMA
    )


def training_schema(window_size: int = 3) -> Schema:
    """Return the scoring schema extended with the columns of the labelled record."""
    return {
        LINE_NO: "bigint",
        **scoring_schema(window_size),
        **uniform_schema("bigint", (ORIGINAL_OBLIGATION, RESPONSE_MONTH, LABEL)),
    }
