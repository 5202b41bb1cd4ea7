"""Ingestion control table: the load configuration and watermarks of each source table."""

from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros
from pyspark.sql.types import StructType, TimestampType

from tillhouse.functions.times import EPOCH
from tillhouse.operators.frames import literal_frame
from tillhouse.sources.journal import Journal

# Sentinel watermark that causes all rows to be loaded.
NEVER_LOADED = datetime(1900, 1, 1, tzinfo=UTC)

LOAD_TYPES = ("full", "incremental")
WATERMARK_FIELDS = ("last_loaded_at", "batch_after")


@dataclass(frozen=True)
class LoadRule:
    """One row of the control table.

    ``batch_after`` is the watermark used as the lower bound of the latest batch. It is None until
    an ingestion run has stored a batch.
    """

    table_name: str
    source_schema: str
    load_type: str
    watermark_column: str | None
    last_loaded_at: datetime
    batch_after: datetime | None = None

    @property
    def is_incremental(self) -> bool:
        """Whether only rows after the watermark are loaded."""
        return self.load_type == "incremental"

    def fault(self, schema: StructType | None) -> str | None:
        """Validate this rule against a table schema and return an error code, or None if valid.

        A ``schema`` of None means that the table is missing.
        """
        if schema is None:
            return "unknown_table"
        if self.load_type not in LOAD_TYPES:
            return "unknown_load_type"
        timestamp_columns = [
            field.name for field in schema if field.dataType == TimestampType()
        ]
        if self.is_incremental and self.watermark_column not in timestamp_columns:
            return "no_watermark_column"
        return None

    def is_loaded(self, run_start: datetime) -> bool:
        """Return whether this run, or a later one, has already stored its batch."""
        return self.batch_after is not None and self.last_loaded_at >= run_start

    def lower_bound(self, run_start: datetime) -> datetime:
        """Return the watermark to extract from.

        A rerun on the same date overwrites that date's partition, so it must reuse the previous
        run's lower bound.
        """
        if (
            self.batch_after is not None
            and self.last_loaded_at.date() == run_start.date()
        ):
            return self.batch_after
        return self.last_loaded_at


def _to_json(rule: LoadRule) -> dict:
    fields = asdict(rule)
    return fields | {
        name: fields[name].isoformat() for name in WATERMARK_FIELDS if fields[name]
    }


def _from_json(fields: dict) -> LoadRule:
    watermarks = {
        name: datetime.fromisoformat(fields[name])
        for name in WATERMARK_FIELDS
        if fields[name]
    }
    return LoadRule(**fields | watermarks)


class ControlTable:
    """The control table, stored in a journal because it has only one row per source table."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._journal = Journal(spark, path)

    def rules(self) -> list[LoadRule]:
        """Return the stored load rules, ordered by table name."""
        return [
            _from_json(fields) for _, fields in sorted(self._journal.read().items())
        ]

    def rules_for(self, definitions: DataFrame) -> list[LoadRule]:
        """Build load rules from ``definitions``, preserving the watermarks of registered tables."""
        stored_rules = {rule.table_name: rule for rule in self.rules()}
        columns = ["table_name", "source_schema", "load_type", "watermark_column"]
        rules = []
        for *values, watermark in definitions.select(
            *columns, unix_micros(WATERMARK_FIELDS[0])
        ).collect():
            rule = LoadRule(*values, EPOCH + timedelta(microseconds=watermark))
            existing = stored_rules.get(rule.table_name, rule)
            rules.append(
                replace(
                    rule, **{name: getattr(existing, name) for name in WATERMARK_FIELDS}
                )
            )
        return rules

    def register(self, definitions: DataFrame) -> None:
        """Replace all rules with ``rules_for(definitions)``. Unlisted tables stop being loaded."""
        rules = self.rules_for(definitions)
        with self._journal.edit() as state:
            state.clear()
            state.update({rule.table_name: _to_json(rule) for rule in rules})

    def marks(self, column_name: str = "last_loaded_at") -> DataFrame:
        """Return each ``table_name`` with its stored watermark at the time of the call."""
        rows = [(rule.table_name, rule.last_loaded_at) for rule in self.rules()]
        return literal_frame(
            self._spark, rows, f"table_name string, {column_name} timestamp"
        )

    def advance(self, table: str, run_start: datetime, batch_after: datetime) -> None:
        """Advance the watermark once the table's rows since ``batch_after`` are safely stored."""
        with self._journal.edit() as state:
            state[table].update(
                last_loaded_at=run_start.isoformat(),
                batch_after=batch_after.isoformat(),
            )

    def reset(self) -> None:
        """Reset all watermarks so that the next ingestion run reloads every table in full."""
        with self._journal.edit() as state:
            for fields in state.values():
                fields.update(last_loaded_at=NEVER_LOADED.isoformat(), batch_after=None)
