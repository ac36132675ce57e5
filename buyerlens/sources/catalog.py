"""File-based catalog of named, versioned datasets. Requires no metastore or other service."""

from pyspark.sql import DataFrame, SparkSession

from buyerlens.errors import StorageError
from buyerlens.sources.storage import Location
from buyerlens.sources.tables import read_table, create_small_table, write_verified

_MANIFEST_FILE = "manifest.json"
_DATA_DIR = "data"
_LISTING_TYPES = {
    "dataset_name": "string",
    "dataset_version": "string",
    "location": "string",
    "row_count": "bigint",
    "description": "string",
}


class Catalog:
    """Catalog of datasets stored under ``<root>/<name>/<version>``. Versions are immutable."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._root = Location(spark, root)

    def publish(
        self, name: str, version: str, df: DataFrame, description: str = ""
    ) -> bool:
        """Write and verify a new version. Returns False, writing nothing, if it exists already."""

        def write_dataset(staging_dir: Location) -> None:
            row_count = write_verified(df, (staging_dir / _DATA_DIR).path)
            (staging_dir / _MANIFEST_FILE).write_json(
                _build_manifest(df, row_count, description, location=None)
            )

        return (self._root / name / version).publish(write_dataset)

    def register(
        self, name: str, version: str, location: str, description: str = ""
    ) -> bool:
        """Register an external Parquet dataset by name and version without scanning its rows.

        The row count is not recorded because the catalog cannot prevent external data changes.
        """

        def write_manifest(staging_dir: Location) -> None:
            df = read_table(self.spark, location)
            (staging_dir / _MANIFEST_FILE).write_json(
                _build_manifest(df, None, description, location)
            )

        return (self._root / name / version).publish(write_manifest)

    def load(self, name: str, version: str | None = None) -> DataFrame:
        """Load a version (latest by default). Raise if its schema differs from the manifest."""
        manifest = self.describe(name, version)
        df = read_table(self.spark, manifest["location"])
        if df.dtypes != list(manifest["columns"].items()):
            raise StorageError(
                f"{name}: recorded {manifest['columns']} but found {df.dtypes}"
            )
        return df

    def create_view(self, name: str, version: str | None = None) -> None:
        """Register a version as a temporary view named after the dataset."""
        self.load(name, version).createOrReplaceTempView(f"`{name}`")

    def describe(self, name: str, version: str | None = None) -> dict:
        """Return a version's manifest: location, row count, columns and description."""
        available_versions = self.versions(name)
        if version is None and available_versions:
            version = available_versions[-1]
        if version not in available_versions:
            raise StorageError(
                f"dataset {name!r} has no version {version!r}; it has {available_versions}"
            )
        version_dir = self._root / name / version
        manifest = (version_dir / _MANIFEST_FILE).read_json()
        return manifest | {
            "location": manifest["location"] or (version_dir / _DATA_DIR).path
        }

    def versions(self, name: str) -> list[str]:
        """List a dataset's versions, sorted by length and then value so that 10 follows 9."""
        return sorted(
            (self._root / name).names(), key=lambda version: (len(version), version)
        )

    def listing(self) -> DataFrame:
        """Return one row per dataset version in the catalog."""
        rows = []
        for name in self._root.names():
            for version in self.versions(name):
                manifest = self.describe(name, version)
                rows.append(
                    (
                        name,
                        version,
                        manifest["location"],
                        manifest["rows"],
                        manifest["description"],
                    )
                )
        return create_small_table(self.spark, rows, _LISTING_TYPES)


def _build_manifest(
    df: DataFrame, row_count: int | None, description: str, location: str | None
) -> dict:
    column_types = dict(df.dtypes)
    return {
        "location": location,
        "rows": row_count,
        "columns": column_types,
        "description": description,
    }
