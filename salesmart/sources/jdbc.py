"""Relational sources and sinks over JDBC.

``read_jdbc`` reads a table in parallel ranges: Spark's numeric range split when the
partitioning column is numeric, or explicit range predicates for a text column (each range
half-open, the first also taking NULLs), so every row is read exactly once whatever the
number of ranges.

``JdbcReplica`` applies replica changes to a relational table by primary key. Each batch's
net changes are written in parallel to a staging table, then one transaction on the
database deletes the changed keys and inserts their new rows, so readers never see half a
batch. The table, its schema and new columns are created when missing; identifiers are
quoted. Timestamps are stored as UTC wall-clock values; they travel as text, because a JDBC
timestamp passes through the time zone of the machine that sends or reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..specs import EntitySpec

TIMES = ("timestamp", "timestamp_ntz")


def hex_boundaries(ranges: int) -> list[str]:
    """Split points for text keys that start with lower-case hex digits (UUIDs).

    Keys of another form need ``boundaries`` of their own in ``read_jdbc``.
    """
    digits = 1
    while 16 ** digits < ranges:
        digits += 1
    return [f"{i * 16 ** digits // ranges:0{digits}x}" for i in range(1, ranges)]


def key_boundaries(spark: SparkSession, url: str, table: str, column: str, ranges: int,
                   properties: dict | None = None) -> list:
    """Values of ``column`` that cut ``table`` into ``ranges`` ranges of about equal size.

    The database walks its keys in order and returns every n-th, so keys of any form and collation
    spread evenly, and only the bounds reach Spark.
    """
    props, key = dict(properties or {}), f'"{column}"'
    present = f"FROM {table} WHERE {key} IS NOT NULL"
    rows = spark.read.jdbc(url, f'(SELECT COUNT(*) AS "n" {present}) counted', properties=props).first()["n"]
    step = -(-int(rows) // ranges)
    if ranges < 2 or step == 0:
        return []
    walked = f'SELECT {key} AS "key", ROW_NUMBER() OVER () AS "at" FROM (SELECT {key} {present} ORDER BY {key}) ordered'
    cuts = spark.read.jdbc(url, f'(SELECT "key", "at" FROM ({walked}) walked WHERE MOD("at", {step}) = 0) cuts', properties=props)
    found = [r["key"] for r in sorted(cuts.collect(), key=lambda r: r["at"])]
    return list(dict.fromkeys(found))[:ranges - 1]


def range_predicates(column: str, boundaries: list) -> list[str]:
    """Half-open ranges of text or numbers covering every value once; NULL goes to the first range."""
    q = f'"{column}"'
    if not boundaries:
        return ["1=1"]
    lit = ["'" + b.replace("'", "''") + "'" if isinstance(b, str) else str(b) for b in boundaries]
    preds = [f"{q} < {lit[0]} OR {q} IS NULL"]
    preds += [f"{q} >= {a} AND {q} < {b}" for a, b in zip(lit, lit[1:])]
    preds.append(f"{q} >= {lit[-1]}")
    return preds


def read_jdbc(spark: SparkSession, url: str, table: str, column: str, ranges: int,
              boundaries: list | None = None, lower=None, upper=None, properties: dict | None = None) -> DataFrame:
    """Read ``table`` split into ``ranges`` parallel reads over ``column``.

    The ranges end at ``boundaries``, lie evenly between the numbers ``lower`` and ``upper``, or by
    default hold about equally many rows each (``key_boundaries``).
    """
    props = dict(properties or {})
    if lower is not None and upper is not None:
        return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                               numPartitions=ranges, properties=props)
    if boundaries is None:
        boundaries = key_boundaries(spark, url, table, column, ranges, props)
    preds = range_predicates(column, boundaries)
    return spark.read.jdbc(url, table, predicates=preds, properties=props)


def text_column_type(url: str, key: bool = False) -> str:
    """Column type for text in a table that Spark writes to over ``url``."""
    return _sql_type("string", url, key)


def connection(spark: SparkSession, url: str, properties: dict[str, str] | None = None):
    """A JDBC connection opened on the Spark driver for DDL and the apply transaction.

    ``properties`` are those of the database's driver, such as ``user`` and ``password``.
    """
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for name, value in (properties or {}).items():
        props.setProperty(name, value)
    return jvm.java.sql.DriverManager.getConnection(url, props)


def _sql_type(dtype: str, url: str = "", key: bool = False) -> str:
    if dtype == "string":
        if key and not url.startswith("jdbc:postgresql:"):
            return "VARCHAR(1024)"  # most databases index no text of unbounded length
        # Spark binds a NULL text value as CLOB for embedded Derby, which only a CLOB column accepts.
        return "CLOB" if url.startswith("jdbc:derby:") else "TEXT"
    if dtype.startswith("decimal"):
        return dtype.upper()
    if dtype in TIMES:
        # Embedded Derby reads its own timestamps through the time zone of this process, text not.
        return "VARCHAR(40)" if url.startswith("jdbc:derby:") else "TIMESTAMP"
    if dtype == "boolean":
        return "BOOLEAN"
    if dtype == "bigint":
        return "BIGINT"
    if dtype == "int":
        return "INTEGER"
    raise ValueError(dtype)


def _execute(conn, sql: str) -> None:
    st = conn.createStatement()
    try:
        st.execute(sql)
    finally:
        st.close()


def _table_exists(conn, schema: str, table: str) -> bool:
    rs = conn.getMetaData().getTables(None, schema, table, None)
    try:
        return bool(rs.next())
    finally:
        rs.close()


def _columns(conn, schema: str, table: str) -> list[str]:
    rs = conn.getMetaData().getColumns(None, schema, table, None)
    out = []
    try:
        while rs.next():
            out.append(rs.getString("COLUMN_NAME"))
    finally:
        rs.close()
    return out


def _schema_exists(conn, schema: str) -> bool:
    rs = conn.getMetaData().getSchemas()
    try:
        while rs.next():
            if rs.getString("TABLE_SCHEM") == schema:
                return True
    finally:
        rs.close()
    return False


class JdbcReplica:
    """A relational replica of one entity, maintained from applied replica batches."""

    def __init__(self, spark: SparkSession, url: str, schema: str, table: str, spec: EntitySpec,
                 properties: dict[str, str] | None = None):
        self.spark, self.url, self.schema, self.table, self.spec = spark, url, schema, table, spec
        self.properties = properties or {}

    @property
    def qualified(self) -> str:
        return f'"{self.schema}"."{self.table}"'

    @property
    def staging(self) -> str:
        return f'"{self.schema}"."{self.table}__changes"'

    def _ensure(self, conn, columns: list[tuple[str, str]]) -> None:
        if not _schema_exists(conn, self.schema):
            _execute(conn, f'CREATE SCHEMA "{self.schema}"')
        staged = [(c, "string" if t in TIMES else t) for c, t in columns] + [("_deleted", "boolean")]
        for name, cols in ((self.table, columns), (f"{self.table}__changes", staged)):
            if not _table_exists(conn, self.schema, name):
                ddl = ", ".join(f'"{c}" {self._type(c, t)}' for c, t in cols)
                pk = ""
                if name == self.table:
                    pk = ", PRIMARY KEY (" + ", ".join(f'"{k}"' for k in self.spec.keys) + ")"
                    ddl = ", ".join(f'"{c}" {self._type(c, t)}' + (" NOT NULL" if c in self.spec.keys else "")
                                    for c, t in cols)
                _execute(conn, f'CREATE TABLE "{self.schema}"."{name}" ({ddl}{pk})')
            else:
                have = set(_columns(conn, self.schema, name))
                for c, t in cols:
                    if c not in have:
                        _execute(conn, f'ALTER TABLE "{self.schema}"."{name}" ADD COLUMN "{c}" {self._type(c, t)}')

    def create(self) -> None:
        """Create the table if it is missing."""
        conn = connection(self.spark, self.url, self.properties)
        try:
            self._ensure(conn, [(c, self.spec.dtype(c)) for c in self.spec.bronze_columns])
        finally:
            conn.close()

    def _type(self, column: str, dtype: str) -> str:
        return _sql_type(dtype, self.url, key=column in self.spec.keys)

    def apply(self, events: DataFrame) -> None:
        """Write the last event of each touched key in one transaction; doing so again changes nothing."""
        keys = list(self.spec.keys)
        changed = events.withColumn("_deleted", F.col("_op") == "d")
        skip = {"_partition", "_seq", "_deleted", "_op", "_ts_ms", "_tombstone"}
        data_cols = [c for c in changed.columns if c not in skip]
        types = [(c, self._dtype(changed, c)) for c in data_cols]
        rows = changed.select(*[self._to_db(F.col(c), t).alias(c) for c, t in types], "_deleted")
        conn = connection(self.spark, self.url, self.properties)
        try:
            self._ensure(conn, types)
            _execute(conn, f"DELETE FROM {self.staging}")
            rows.write.mode("append").jdbc(self.url, self.staging, properties=self.properties)
            conn.setAutoCommit(False)
            match = " AND ".join(f't."{k}" = s."{k}"' for k in keys)
            cols = ", ".join(f'"{c}"' for c, _ in types)
            values = ", ".join(f'CAST(CAST("{c}" AS VARCHAR(40)) AS {self._type(c, t)})' if t in TIMES else f'"{c}"' for c, t in types)
            _execute(conn, f"DELETE FROM {self.qualified} t WHERE EXISTS (SELECT 1 FROM {self.staging} s WHERE {match})")
            _execute(conn, f'INSERT INTO {self.qualified} ({cols}) SELECT {values} FROM {self.staging} WHERE NOT "_deleted"')
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()

    def _dtype(self, df: DataFrame, c: str) -> str:
        try:
            return self.spec.dtype(c)
        except KeyError:
            return df.schema[c].dataType.simpleString()

    @staticmethod
    def _to_db(c, dtype: str):
        return F.date_format(c.cast("timestamp_ntz"), "yyyy-MM-dd HH:mm:ss.SSSSSS") if dtype in TIMES else c

    def read(self) -> DataFrame:
        """The table as Spark rows with the entity's types (timestamps back from UTC), read in parallel key ranges."""
        table = self.spark.read.jdbc(self.url, self.qualified, properties=self.properties)
        fields = ", ".join(f'CAST("{f.name}" AS VARCHAR(40)) AS "{f.name}"' if f.dataType.typeName() in TIMES else f'"{f.name}"'
                           for f in table.schema)
        ranges = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        key = self.spec.keys[0]
        df = read_jdbc(self.spark, self.url, f"(SELECT {fields} FROM {self.qualified}) replica", key, ranges,
                       key_boundaries(self.spark, self.url, self.qualified, key, ranges, self.properties), properties=self.properties)
        cols = []
        for c in df.columns:
            try:
                t = self.spec.dtype(c)
            except KeyError:
                t = None
            cols.append(F.col(c).cast(t).alias(c) if t else F.col(c))
        return df.select(*cols)
