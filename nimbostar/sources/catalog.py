"""Read and write the location catalog: one XML file per site, ``<site>.xml``, with a ``<location>`` per entry.

A site's entries may continue in ``<site>@1.xml``, ``<site>@2.xml`` and so on. Large files are split across tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    nullif,
    regexp_replace,
    split,
    url_decode,
    url_encode,
    xpath_string,
)

from nimbostar.functions import ROWS_PER_PARTITION, with_pushdown_barrier
from nimbostar.functions.cells import trimmed
from nimbostar.sources.assembly import write_files
from nimbostar.sources.files import decode_path, exists
from nimbostar.sources.xml_entries import WHOLE_FILE_BYTES, read_entries

# XML child element -> catalog column.
FIELDS = {
    "name": "location_name",
    "apiName": "api_name",
    "code": "location_code",
    "region": "region",
}

# This character is illegal in XML, so it is a safe delimiter for extracting all fields in a single XPath parse.
_SEPARATOR = "\x01"
_ALL_FIELDS = f"""concat({f", '{_SEPARATOR}', ".join(f"/location/{element}" for element in FIELDS)})"""

_ENTRY_IDS_PER_FILE = 100_000


def parse_entries(entries: DataFrame) -> DataFrame:
    """Parse rows of ``site``, ``entry_id`` and ``entry_xml`` into catalog rows with the columns in ``FIELDS``.

    Each field is the text content of the first child element whose name matches exactly. Spark's XML source cannot
    express this: it is case-insensitive and keeps nested markup as text.
    """
    fields = with_pushdown_barrier(
        split(xpath_string("entry_xml", lit(_ALL_FIELDS)), _SEPARATOR)
    )
    columns = (
        trimmed(get("fields", index)).alias(name)
        for index, name in enumerate(FIELDS.values())
    )
    return entries.withColumn("fields", fields).select("site", "entry_id", *columns)


def read_catalog(
    spark: SparkSession, folder: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read all sites' entries as ``site``, an ``entry_id`` that increases in catalog order, and four trimmed fields.

    Missing fields are empty strings, never null. A malformed file or an empty catalog raises an error, since
    an extract over a truncated catalog would appear complete.
    """
    if exists(spark, folder):
        name_parts = split(regexp_replace(decode_path("file"), r"\.xml\z", ""), "@")
        file_index = coalesce(get(name_parts, 1), lit("0")).cast("decimal(19,0)")
        keys = {
            "site": url_decode(name_parts[0]),
            "entry_id": file_index * ROWS_PER_PARTITION + col("place"),
        }
        catalog = parse_entries(
            read_entries(spark, folder, whole_file_bytes).withColumns(keys)
        )
        if not catalog.isEmpty():
            return catalog
    raise ValueError(f"the catalog in {folder} lists no locations")


def write_catalog(entries: DataFrame, folder: str) -> int:
    """Write rows of ``site``, ``entry_id`` and ``entry_xml`` as catalog files and return the file count."""
    file_index = nullif(expr(f"entry_id div {_ENTRY_IDS_PER_FILE}"), lit(0))
    path = concat(concat_ws("@", url_encode("site"), file_index), lit(".xml"))
    lines = entries.select(path, "entry_id", "entry_xml").toDF(
        "path", "position", "text"
    )
    return write_files(lines, folder, opening="<locations>\n", closing="</locations>\n")
