"""The seven rollups of the fact table, and the HyperLogLog sketches used by the dashboard cards.

Each rollup defines what a single fact contributes and how rows of the same grain are merged. The same definition is
used for full rebuilds, for the partial aggregates appended by each micro-batch, and for merging those on read.
Distinct users, sessions and buyers are stored as one row per day and ID. This gives exact distinct counts over any set
of days without collecting a whole day's IDs into a single value.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tillstream.functions.numbers import MONEY
from tillstream.functions.sql import named_columns
from tillstream.schemas import Table

PURCHASE = "event_type = 'purchase'"
REVENUE = f"IF({PURCHASE}, price, 0.00)"
IN_SESSION = "user_session != ''"

# A sketch with 2^16 registers uses at most 64 KB. Its standard error is about 0.4%, so 2% is five standard errors.
SKETCH_BITS = 16
SKETCH_EXPRESSIONS = {
    "users": "user_id",
    "sessions": "nullif(user_session, '')",
    "buyers": f"IF({PURCHASE}, user_id, NULL)",
}


@dataclass(frozen=True, eq=False)
class Rollup:
    """A rollup definition. ``contributions`` maps the fact columns in ``inputs`` to rows with the table's columns.

    ``measures`` maps each measure to the aggregate function that merges it. If ``spans_days`` is set, a group can cover
    several days, and ``event_date`` is only a partition column rather than part of the grain.
    """

    table: Table
    inputs: tuple[str, ...]
    contributions: Callable[[DataFrame], DataFrame]
    measures: dict[str, str] = field(default_factory=dict)
    spans_days: bool = False

    @property
    def columns(self) -> list[str]:
        return [
            column
            for column in self.table.columns
            if not (self.spans_days and column == "event_date")
        ]

    def merge(self, partial_rows: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per group."""
        return self._merged(partial_rows, self.columns)

    def merge_by_day(self, partial_rows: DataFrame) -> DataFrame:
        """Merge to the storage grain of one row per day and group, which lets each day be rebuilt from its own facts."""
        return self._merged(partial_rows, self.table.columns)

    def build(self, facts: DataFrame) -> DataFrame:
        """Build the rollup from the given facts without deduplicating them."""
        return self.merge(self.contributions(facts))

    def build_by_day(self, facts: DataFrame) -> DataFrame:
        return self.merge_by_day(self.contributions(facts))

    def _merged(self, partial_rows: DataFrame, columns: Iterable[str]) -> DataFrame:
        grain = [column for column in columns if column not in self.measures]
        types = self.table.columns
        agg_exprs = {
            name: f"CAST({function}({name}) AS {types[name]})"
            for name, function in self.measures.items()
        }
        return (
            partial_rows.groupBy(*grain).agg(*named_columns(**agg_exprs))
            if agg_exprs
            else partial_rows.select(*grain).distinct()
        )


def event_measures(facts: DataFrame) -> DataFrame:
    """Add per-row ``events`` and ``revenue`` measures so that rollup reports can also run directly on facts."""
    return facts.selectExpr("*", "1L AS events", f"{REVENUE} AS revenue")


def sale_measures(facts: DataFrame) -> DataFrame:
    """Filter to purchases and add per-row ``purchases`` and ``revenue`` measures."""
    return facts.filter(PURCHASE).selectExpr("*", "1L AS purchases", "price AS revenue")


def session_measures(facts: DataFrame) -> DataFrame:
    """Map each fact to a single-event session row."""
    return facts.selectExpr(
        "event_date",
        "user_session",
        "user_id",
        "event_time AS first_event",
        "event_time AS last_event",
        "1L AS events",
        "IF(event_type = 'view', 1L, 0L) AS views",
        "IF(event_type = 'cart', 1L, 0L) AS carts",
        f"IF({PURCHASE}, 1L, 0L) AS purchases",
        f"{REVENUE} AS revenue",
    )


def sketch_sql(sketch_name: str) -> str:
    """Return SQL that builds a mergeable HyperLogLog sketch for an entry of `SKETCH_EXPRESSIONS`."""
    return f"hll_sketch_agg({SKETCH_EXPRESSIONS[sketch_name]}, {SKETCH_BITS})"


def sketch_estimate_sql(sketch_expr: str) -> str:
    return f"hll_sketch_estimate(hll_union_agg({sketch_expr}))"


def _user_and_session_rows(facts: DataFrame) -> DataFrame:
    """Explode each fact into a user row and, if it has a session, a session row. The other ID column is null."""
    user_struct = (
        "named_struct('user_id', user_id, 'user_session', CAST(NULL AS STRING))"
    )
    session_struct = (
        "named_struct('user_id', CAST(NULL AS BIGINT), 'user_session', user_session)"
    )
    exploded = facts.selectExpr(
        "event_date", f"inline(array({user_struct}, {session_struct}))"
    )
    return exploded.filter(f"user_id IS NOT NULL OR {IN_SESSION}")


def _additive_rollup(
    name: str, dimensions: dict[str, str], count_column: str, contributions: Callable
) -> Rollup:
    columns = {
        "event_date": "DATE",
        **dimensions,
        count_column: "BIGINT",
        "revenue": MONEY,
    }
    table = Table(name, columns, split_by_day=True, small_days=True)
    inputs = ("event_date", "event_type", "price", *dimensions)
    return Rollup(table, inputs, contributions, {count_column: "sum", "revenue": "sum"})


DAILY_FUNNEL = _additive_rollup(
    "daily_funnel",
    {"event_type": "STRING", "primary_category": "STRING"},
    "events",
    event_measures,
)
HOURLY_ACTIVITY = _additive_rollup(
    "hourly_activity",
    {"hour_of_day": "INT", "day_of_week": "INT", "event_type": "STRING"},
    "events",
    event_measures,
)
CATEGORY_SALES = _additive_rollup(
    "category_sales",
    {"primary_category": "STRING", "sub_category": "STRING"},
    "purchases",
    sale_measures,
)
BRAND_SALES = _additive_rollup(
    "brand_sales", {"brand": "STRING"}, "purchases", sale_measures
)

DAILY_UNIQUES = Rollup(
    Table(
        "daily_uniques",
        {"event_date": "DATE", "user_id": "BIGINT", "user_session": "STRING"},
        split_by_day=True,
        sort_by=("user_id", "user_session"),
    ),
    ("event_date", "user_id", "user_session"),
    _user_and_session_rows,
)
DAILY_BUYERS = Rollup(
    Table(
        "daily_buyers",
        {"event_date": "DATE", "user_id": "BIGINT"},
        split_by_day=True,
        sort_by=("user_id",),
    ),
    ("event_date", "event_type", "user_id"),
    lambda facts: facts.filter(PURCHASE),
)

SESSION_STATE = Rollup(
    Table(
        "session_state",
        {
            "event_date": "DATE",
            "user_session": "STRING",
            "user_id": "BIGINT",
            "first_event": "TIMESTAMP",
            "last_event": "TIMESTAMP",
            **dict.fromkeys(("events", "views", "carts", "purchases"), "BIGINT"),
            "revenue": MONEY,
        },
        split_by_day=True,
        sort_by=("user_session",),
    ),
    ("event_date", "user_session", "user_id", "event_time", "event_type", "price"),
    lambda facts: session_measures(facts.filter(IN_SESSION)),
    {
        "user_id": "max",
        "first_event": "min",
        "last_event": "max",
        **dict.fromkeys(("events", "views", "carts", "purchases", "revenue"), "sum"),
    },
    spans_days=True,
)

_CARD_GRAIN = {
    "event_date": "DATE",
    "event_type": "STRING",
    "primary_category": "STRING",
}
CARD_SKETCHES = Rollup(
    Table(
        "card_sketches",
        {**_CARD_GRAIN, "users": "BINARY", "sessions": "BINARY"},
        split_by_day=True,
        small_days=True,
    ),
    (*_CARD_GRAIN, "user_id", "user_session"),
    lambda facts: facts.groupBy(*_CARD_GRAIN).agg(
        *named_columns(users=sketch_sql("users"), sessions=sketch_sql("sessions"))
    ),
    dict.fromkeys(("users", "sessions"), "hll_union_agg"),
)

ADDITIVE_ROLLUPS = (DAILY_FUNNEL, HOURLY_ACTIVITY, CATEGORY_SALES, BRAND_SALES)
DISTINCT_ROLLUPS = (DAILY_UNIQUES, DAILY_BUYERS)
DATED_ROLLUPS = (*ADDITIVE_ROLLUPS, *DISTINCT_ROLLUPS)
ROLLUPS = (*DATED_ROLLUPS, SESSION_STATE)

RollupRows = dict[Rollup, DataFrame]


def required_columns(rollups: Iterable[Rollup]) -> list[str]:
    """Return the fact columns read by any of the given rollups."""
    return list(dict.fromkeys(column for rollup in rollups for column in rollup.inputs))


def build_all(facts: DataFrame, rollups: Iterable[Rollup] = ROLLUPS) -> RollupRows:
    return {rollup: rollup.build(facts) for rollup in rollups}
