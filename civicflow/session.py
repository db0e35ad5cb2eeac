"""Session helpers: where a job may keep the data it writes, and how tables are read."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must write (Bronze runs, Gold snapshots, stream checkpoints) keep their
    data below this folder so every executor sees it. Only a local-mode session (a test
    on one machine) without the setting gets a fresh folder of its own; on a cluster a
    missing setting is an error, since a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="civicflow-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared root, one per call."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def catalog_options(name: str, warehouse: str) -> dict[str, str]:
    """Session settings for an Iceberg catalog ``name`` that keeps its tables in the folder ``warehouse``.

    The Iceberg runtime package must be on the session's class path."""
    return {
        "spark.sql.extensions": "org.apache.iceberg.spark.extensions.IcebergSparkSessionExtensions",
        f"spark.sql.catalog.{name}": "org.apache.iceberg.spark.SparkCatalog",
        f"spark.sql.catalog.{name}.type": "hadoop",
        f"spark.sql.catalog.{name}.warehouse": warehouse,
    }


def object_store_options(endpoint: str, access_key: str | None = None, secret_key: str | None = None) -> dict[str, str]:
    """Session settings for ``s3a://`` paths in an S3-compatible store at ``endpoint``.

    Without keys, Hadoop's usual chain of credential providers applies."""
    options = {"spark.hadoop.fs.s3a.endpoint": endpoint, "spark.hadoop.fs.s3a.path.style.access": "true"}
    if access_key is not None and secret_key is not None:
        options |= {
            "spark.hadoop.fs.s3a.access.key": access_key,
            "spark.hadoop.fs.s3a.secret.key": secret_key,
            "spark.hadoop.fs.s3a.aws.credentials.provider": "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider",
        }
    return options
