"""Storage paths, formats and partitioning of the datamart tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creditmart.modeling.bank import ModelRegistry, validate_model_name
from creditmart.schemas import (
    ATTRIBUTES,
    CLICKSTREAM,
    DATE,
    DOUBLE,
    FINANCIALS,
    INT,
    LATE_LEDGER,
    LEDGER,
    TEXT,
    amend_schema,
)
from creditmart.session import new_scratch_dir
from creditmart.sources.snapshots import SnapshotTable
from creditmart.sources.versioned import (
    KeyedTable,
    VersionedDirectory,
    VersionedSnapshotTable,
)

MONTHLY_TABLES = ("ledger", "attributes", "financials", "activity")


class Datamart:
    """The bronze, silver and gold tables and the model registry under one `root` directory.

    Fact tables are partitioned by `snapshot_date`. Tables that hold state as of a run date
    are partitioned by `processing_date`, and their rows keep their original dates.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

        self.bronze_ledger = self._facts("bronze/ledger", csv=LEDGER)
        self.bronze_clickstream = self._facts("bronze/clickstream", csv=CLICKSTREAM)
        self.bronze_attributes = self._states("bronze/attributes", csv=ATTRIBUTES)
        self.bronze_financials = self._states("bronze/financials", csv=FINANCIALS)
        self.bronze_ledger_history = self._states(
            "bronze/ledger_history",
            csv=amend_schema(LEDGER, months_diff=DOUBLE, mob=INT, dpd=INT),
        )

        self.silver_ledger = self._facts("silver/ledger")
        self.silver_clickstream = self._facts("silver/clickstream")
        self.silver_attributes = self._states("silver/attributes")
        self.silver_financials = self._states("silver/financials")

        self.extended_ledger = self._facts("silver/extended_ledger")
        self.extended_ledger_history = self._states("silver/extended_ledger_history")
        self.extended_clickstream = self._facts("silver/extended_clickstream")
        self.extended_attributes = self._states("silver/extended_attributes")
        self.extended_financials = self._states("silver/extended_financials")

        self.labels = self._facts("gold/label_store")
        self.features = self._facts("gold/feature_store")
        self.labelled_features = self._facts("gold/labelled_feature_store")
        self.extended_features = self._facts("gold/extended_feature_store")
        self.cumulative_features = self._table(
            "gold/cumulative_feature_store", "run_date", None
        )

        self.monthly_bronze = self._monthly("bronze")
        self.monthly_silver = self._monthly("silver")
        self.monthly_labels = self._facts("gold/monthly_label_store")
        self.monthly_features = self._facts("gold/monthly_feature_store")

        self.late_ledger_rows = VersionedDirectory(
            spark, self.path("bronze/late_ledger_rows")
        )
        self.keyed_ledger = VersionedSnapshotTable(
            spark,
            self.path("silver/keyed_ledger"),
            amend_schema(LATE_LEDGER, change_type=TEXT),
        )
        self.current_customers = self._keyed("silver/current_customers", "customer_id")

        self.live_labels = self._keyed("live/label_store", "loan_id", "snapshot_date")
        self.live_alerts = self._keyed("live/default_alerts", "loan_id")
        self.live_financials = self._keyed("live/financials", "customer_id")
        self.live_activity = self._keyed(
            "live/monthly_activity", "customer_id", "snapshot_date"
        )

        self.models = ModelRegistry(spark, self.path("model_bank"))

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Datamart":
        """Create an empty datamart in the cluster's shared scratch space."""
        return cls(spark, new_scratch_dir(spark, "datamart"))

    def path(self, name: str) -> str:
        """Return the directory path of table `name`."""
        return f"{self.root}/{name}"

    def predictions(self, model_name: str) -> SnapshotTable:
        """Return the prediction store partition for `model_name`."""
        return self._facts(
            f"gold/model_predictions/model_name={validate_model_name(model_name)}"
        )

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as the latest version of an unpartitioned table and read it back."""
        versioned_dir = VersionedDirectory(self.spark, self.path(name))
        version = versioned_dir.next_version()
        versioned_dir.write(df, version)
        return versioned_dir.read([version], df.schema).drop("version")

    def _monthly(self, layer: str) -> dict[str, SnapshotTable]:
        return {name: self._facts(f"{layer}/monthly_{name}") for name in MONTHLY_TABLES}

    def _keyed(self, name: str, *keys: str) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), keys)

    def _facts(self, name: str, csv: StructType | None = None) -> SnapshotTable:
        return self._table(name, "snapshot_date", csv)

    def _states(self, name: str, csv: StructType | None = None) -> SnapshotTable:
        return self._table(
            name, "processing_date", csv and amend_schema(csv, processing_date=DATE)
        )

    def _table(
        self, name: str, date_column: str, csv: StructType | None
    ) -> SnapshotTable:
        file_format = "csv" if csv else "parquet"
        return SnapshotTable(self.spark, self.path(name), date_column, file_format, csv)
