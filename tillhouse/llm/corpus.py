"""Shared DataFrame helpers for the corpus operators."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import tillhouse
from tillhouse.files import HadoopFileSystem
from tillhouse.llm.words import iter_chunk_slices
from tillhouse.session import apply_defaults, create_scratch_folder

_shipped_app_ids: set[str] = set()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory."""
    return apply_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_cols = {column.lower() for column in df.columns}
    while name in existing_cols:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` to ``df`` as a top-level column, evaluating the struct only once."""
    tmp_col = unused_column_name(df, "fields")
    df = df.withColumn(tmp_col, struct)
    return df.withColumns(
        {name: col(tmp_col)[name] for name in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def row_key() -> Column:
    """Return a non-null composite join key that distinguishes documents with null or duplicate IDs."""
    return F.struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most ``max_rows`` rows from across ``df``, in one partition."""
    row_hash = xxhash64(*df.columns)
    return (
        df.where(pmod(row_hash, lit(max(df.count(), 1))) < 2 * max_rows)
        .orderBy(row_hash)
        .limit(max_rows)
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_labelled: int
) -> DataFrame:
    """Sample at most ``max_labelled`` of ``labels`` (``doc_id``, ``label``) and return their ``text`` and ``label``.

    The limit keeps the labels small enough to broadcast, so the join does not shuffle the texts.
    """
    sampled_df = bounded_sample(
        labels.select("doc_id", "label").dropna(), max_labelled
    ).distinct()
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_df), "doc_id")
        .select("text", "label")
    )


def ship_package_to_executors(spark: SparkSession) -> None:
    """Ship this package to the executors' Python workers once per application, so it need not be installed there."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package_dir = Path(tillhouse.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{create_scratch_folder(spark)}/tillhouse-{uuid.uuid4().hex}.zip"
    HadoopFileSystem(spark).create(path, zip_buffer.getvalue())
    sc.addPyFile(HadoopFileSystem(spark).qualified(path))
    _shipped_app_ids.add(sc.applicationId)


def apply_text_udf(
    docs: DataFrame, func: Callable[[pa.Array], object], return_type: str
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF that returns one ``return_type`` value per row.

    The function receives size-bounded chunks of complete texts, with nulls replaced by empty strings. Only the
    ``text`` column is serialized to the Python workers.
    """
    ship_package_to_executors(docs.sparkSession)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.fill_null("")
            for chunk_slice in iter_chunk_slices(texts):
                yield pa.array(func(texts[chunk_slice]), arrow_type)

    # Marked nondeterministic only to stop the optimizer from copying the UDF into a filter and evaluating it twice.
    return arrow_udf(apply, return_type).asNondeterministic()("text")
