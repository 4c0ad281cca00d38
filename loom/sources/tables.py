"""Table readers with declared schemas.

Each table is one Parquet dataset below a root folder.  Reading with the
declared schema keeps column types fixed whatever the files carry, lets
Catalyst prune columns and push filters into the scan, and fails early when a
file does not match.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_L, _I, _D, _S, _TS, _B = (T.LongType(), T.IntegerType(), T.DoubleType(),
                           T.StringType(), T.TimestampNTZType(), T.BinaryType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "passengers": _schema(("passenger_id", _L), ("survived", _I), ("pclass", _I), ("name", _S),
                          ("sex", _S), ("age", _D), ("sibsp", _I), ("parch", _I), ("ticket", _S),
                          ("fare", _D), ("cabin", _S), ("embarked", _S)),
    "houses": _schema(("id", _L), ("ms_sub_class", _I), ("lot_frontage", _D), ("overall_qual", _I),
                      ("year_built", _I), ("year_remod_add", _I), ("total_bsmt_sf", _I),
                      ("gr_liv_area", _I), ("full_bath", _I), ("garage_cars", _I),
                      ("garage_area", _I), ("sale_price", _D)),
    "stores": _schema(("store_id", _L), ("city", _S), ("street_address", _S), ("longitude", _D),
                      ("latitude", _D), ("potential", _I), ("staff", _I), ("capacity", _I),
                      ("cost", _S)),
    "shop_sales": _schema(("date", _S), ("store_id", _L), ("item_id", _L), ("item_price", _D),
                          ("item_cnt_day", _D), ("recorded_at", _TS)),
    "movies": _schema(("movie_id", _L), ("title", _S), ("genres", _S)),
    "ratings": _schema(("user_id", _L), ("movie_id", _L), ("rating", _D), ("timestamp", _L)),
    "articles": _schema(("article_id", _L), ("text", _S), ("summary", _S)),
    "page_blocks": _schema(("doc_id", _L), ("page", _I), ("block_id", _I), ("type", _S),
                           ("x1", _D), ("y1", _D), ("x2", _D), ("y2", _D), ("score", _D),
                           ("text", _S)),
    "product_images": _schema(("product_id", _L), ("url", _S), ("price", _D), ("status", _S),
                              ("height", _I), ("width", _I), ("channels", _I), ("pixels", _B)),
    "price_bars": _schema(("symbol", _S), ("date", _S), ("open", _D), ("high", _D), ("low", _D),
                          ("close", _D), ("volume", _L), ("open_int", _L)),
    "agent_actions": _schema(("account_id", _L), ("episode", _I), ("step", _I), ("symbol", _S),
                             ("date", _S), ("action", _I), ("logged_at", _TS)),
}

PANEL_KEYS = ("id", "item_id", "dept_id", "cat_id", "store_id", "state_id")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root``, enforcing its declared schema.

    The wide demand panel has one column per day, so its schema is taken
    from the files and checked instead: the key columns must be strings and
    every ``d_k`` column an integer.
    """
    path = table_path(root, name)
    if name == "sales_panel":
        df = spark.read.parquet(path)
        check_panel_schema(df)
        return df
    schema = SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path)


def read_table_stream(spark: SparkSession, root: str, name: str,
                      bytes_per_trigger: int = 256 << 20) -> DataFrame:
    """Read table ``name`` as a Structured Streaming file source with its declared schema.

    A micro-batch takes whole files up to ``bytes_per_trigger``, at least one, so
    that the number of batches follows the data and not its number of files.

    A table stored as a folder of part files streams that folder; a table
    stored as a single file streams its parent folder filtered to the file.
    """
    path = table_path(root, name)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    is_dir = p.getFileSystem(conf).getFileStatus(p).isDirectory()
    reader = (spark.readStream.schema(SCHEMAS[name])
              .option("maxBytesPerTrigger", bytes_per_trigger))
    if is_dir:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def check_panel_schema(df: DataFrame) -> None:
    types = dict(df.dtypes)
    missing = [k for k in PANEL_KEYS if types.get(k) != "string"]
    if missing:
        raise ValueError(f"panel key columns missing or not strings: {missing}")
    bad = [c for c, t in df.dtypes if c.startswith("d_") and t not in ("int", "bigint")]
    if bad:
        raise ValueError(f"panel day columns must be integers: {bad[:5]}")


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Fail unless ``df`` has every declared column of ``name`` with its type."""
    want = {f.name: f.dataType for f in SCHEMAS[name].fields}
    have = {f.name: f.dataType for f in df.schema.fields}
    wrong = [c for c, t in want.items() if have.get(c) != t]
    if wrong:
        raise ValueError(f"{name}: columns missing or mistyped: {wrong}")
    return df


# Nulls are empty cells and empty strings are quoted ones; all other text stays as it is.
_CSV = {"header": True, "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write a table as delimited text with a header, so that ``read_csv`` gives back the same values."""
    df.write.options(**_CSV, sep=sep, emptyValue='""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             sep: str = ",") -> DataFrame:
    """Read delimited files with a header; quoted cells may hold line breaks.

    Spark takes an empty string for a null, so quoted empty cells are read as a
    word drawn anew for each reader, and only then become empty strings.
    """
    empty = uuid4().hex
    reader = spark.read.options(**_CSV, sep=sep, multiLine=True, emptyValue=empty)
    found = (reader.schema(schema) if schema is not None else reader.option("inferSchema", True)).csv(path)
    return found.select(*[F.when(found[c] == empty, "").otherwise(found[c]).alias(c) if t == "string" else found[c]
                          for c, t in found.dtypes])
