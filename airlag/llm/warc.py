"""Read and write WARC archives, and archive pages with payload deduplication."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    format_string,
    length,
    lit,
    md5,
    regexp_replace,
    sha2,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructType

from airlag.llm.tasks import limit_batch_size
from airlag.llm.warc_source import RECORD_SCHEMA, WarcDataSource
from airlag.llm.workspace import checkpoint_eagerly
from airlag.operators.lookup import Lookup, left_join
from airlag.session import get_parallelism

PAGE_ID_HEADER = "WARC-Page-ID"

# Standard profile for a revisit record that omits its payload because another record has an identical one.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADERS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    where: Column | str = "true",
    *,
    partition_bytes: int = 2**27,
) -> DataFrame:
    """Read the records of a file, or of all ``.warc`` and ``.warc.gz`` files in a directory tree.

    Predicates in ``where`` on ``record_type``, the other header columns, ``content_length`` or ``file`` are pushed
    down and evaluated before a record's block is read. ``columns`` must include those that ``where`` references;
    if it omits both ``payload`` and ``http_headers``, no block is decoded. Missing headers are null, an empty
    directory yields no rows, and a corrupt file fails the job with an error naming the file. Files are assigned to
    partitions of about ``partition_bytes``.
    """
    _register_data_source(spark)
    schema = StructType.fromDDL(RECORD_SCHEMA)
    schema = StructType([schema[name] for name in columns or schema.names])
    reader = spark.read.format("warc").options(
        partitionBytes=partition_bytes, minPartitions=get_parallelism(spark)
    )
    # Spark 4.1 reuses the filters last pushed to a Python source in later scans of the same DataFrame, losing rows.
    # The partition ID filter is a pushdown barrier for later filters, so every scan gets the same predicates.
    return (
        reader.schema(schema).load(path).filter(where).filter(spark_partition_id() >= 0)
    )


def write_warc(
    records: DataFrame, path: str, *, compress: bool = True, file_bytes: int = 2**27
) -> None:
    """Append records with any of the :func:`read_warc` columns to a directory, in files of about ``file_bytes``.

    Null headers are omitted and null payloads are written as empty. Other columns are ignored.
    """
    _register_data_source(records.sparkSession)
    known_fields = [
        field
        for field in StructType.fromDDL(RECORD_SCHEMA)
        if field.name in records.columns
    ]
    records = records.select(
        [col(field.name).cast(field.dataType) for field in known_fields]
    )
    records.write.format("warc").options(compress=compress, fileBytes=file_bytes).mode(
        "append"
    ).save(path)


def archive_pages(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 100,
    fetched: datetime | None = None,
    **write_options: int,
) -> None:
    """Write one record per ``page_id, url, html`` row, passing ``write_options`` to :func:`write_warc`.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest ID (nulls last) becomes the response record and
    the others become revisit records. Rows with the same ID and HTML are all written and share one record ID. Other
    columns are ignored.
    """
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    pages = pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
    pages = pages.withColumn("digest", sha2("payload", 256))
    duplicates = pages.filter(length("payload") >= min_revisit_bytes).groupBy("digest")
    duplicates = duplicates.agg(
        F.min("page_id").alias("first_id"), count("*").alias("pages")
    ).filter("pages > 1")
    pages = left_join(
        pages, Lookup.measured(checkpoint_eagerly(duplicates.drop("pages")), "digest")
    )

    is_revisit = col("first_id").isNotNull() & ~col("page_id").eqNullSafe(
        col("first_id")
    )
    profile = when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE)
    columns = {
        "record_type": when(is_revisit, "revisit").otherwise("response"),
        "record_id": _record_id("page_id"),
        "date": lit(
            (fetched or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        ),
        "target_uri": col("url"),
        "payload_digest": concat(lit("sha256:"), "digest"),
        "refers_to": when(is_revisit, _record_id("first_id")),
        "content_type": lit("application/http; msgtype=response"),
        "headers": create_map(
            lit(PAGE_ID_HEADER),
            col("page_id").cast("string"),
            lit("WARC-Profile"),
            profile,
        ),
        "http_headers": format_string(_HTTP_HEADERS, length("payload")),
        "payload": when(~is_revisit, col("payload")),
    }
    write_warc(
        pages.select([column.alias(name) for name, column in columns.items()]),
        path,
        **write_options,
    )


def page_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Return ``page_id, payload_bytes, payload_digest, record_type, refers_to, url`` for :func:`archive_pages` output.

    Size and SHA-256 are computed from the stored payloads. A revisit is read without its block and takes both
    from its response, whose page ID is ``refers_to``; all three are null if the response is missing.
    """
    page_id = col("headers")[PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id")
    common_columns = ["record_type", "target_uri", "headers"]
    responses = read_warc(
        spark,
        path,
        [*common_columns, "record_id", "payload"],
        "record_type = 'response'",
    )
    metadata = [
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    ]
    responses = checkpoint_eagerly(
        responses.select(page_id, *metadata, "record_type", "target_uri", "record_id")
    )

    revisits = read_warc(
        spark, path, [*common_columns, "refers_to"], "record_type = 'revisit'"
    )
    revisits = revisits.select(
        page_id, "record_type", "target_uri", col("refers_to").alias("record_id")
    )
    targets = responses.select(
        "record_id",
        "payload_bytes",
        "payload_digest",
        col("page_id").alias("refers_to"),
    )
    revisits = left_join(
        revisits, Lookup.measured(checkpoint_eagerly(targets.distinct()), "record_id")
    )
    return revisits.unionByName(responses, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        col("target_uri").alias("url"),
    )


def _register_data_source(spark: SparkSession) -> None:
    """Register the WARC source. Spark rejects a Python source with filter pushdown unless pushdown is enabled."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
    limit_batch_size(spark)
    spark.dataSource.register(WarcDataSource)


def _record_id(page_id_column: str) -> Column:
    """Derive a deterministic UUID from the page ID and payload digest, so a retried task writes the same IDs."""
    hex_digest = md5(concat_ws(":", page_id_column, "digest"))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
