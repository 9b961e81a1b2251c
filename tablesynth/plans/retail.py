"""Customers and purchases: generated columns, samples, draws, key checks and CSV files.

Customers CSV files have the header ``ID,Name,Age,CountryCode,Salary``; purchases
files ``TransID,CustID,TransTotal,TransNumItems,TransDesc``. Both use CRLF line ends,
minimal quoting and the shortest text of their decimal column.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesynth.functions.draws import new_seed
from tablesynth.operators.columns import (
    id_range,
    uniform_cents,
    with_choice,
    with_letters,
    with_uniform_decimal,
    with_uniform_int,
)
from tablesynth.operators.foreign_keys import assign_foreign_key, reassign_orphans
from tablesynth.operators.membership import flag_membership, with_members, without_members
from tablesynth.operators.records import render_records
from tablesynth.operators.sampling import bernoulli_sample, draw_rows, sampled_flag
from tablesynth.operators.sketches import approx_distinct
from tablesynth.operators.validation import check_customers, check_purchases, split_with_conflicts
from tablesynth.sources.files import (
    CUSTOMERS_DDL,
    PURCHASES_DDL,
    csv_record,
    number_lines,
    read_csv,
    read_csv_records,
    refuse_input_target,
    write_csv,
)
from tablesynth.plans import sqlparts as sql
from tablesynth.sources.storage import computed_once, new_output_folder, read_named_table

log = logging.getLogger(__name__)

CUSTOMERS_HEADER = "ID,Name,Age,CountryCode,Salary"
PURCHASES_HEADER = "TransID,CustID,TransTotal,TransNumItems,TransDesc"
CUSTOMER_COLUMNS = CUSTOMERS_HEADER.split(",")
PURCHASE_COLUMNS = PURCHASES_HEADER.split(",")
SEED = 42


def load_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customers table of a folder of tables, with its fixed schema."""
    return read_named_table(spark, tables_dir, "customers", CUSTOMERS_DDL)


def load_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purchases table of a folder of tables, with its fixed schema."""
    return read_named_table(spark, tables_dir, "purchases", PURCHASES_DDL)


# ---------------------------------------------------------------------------------
# Generated columns on customers, drawn once per ID


def uniform_int_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """customers plus draw_int, uniform on 1..15 per ID."""
    return with_uniform_int(load_customers(spark, tables_dir), "draw_int", 1, 15, "ID", SEED)


def uniform_decimal_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """customers plus draw_amount, uniform on [10, 2000] in cents per ID."""
    return with_uniform_decimal(load_customers(spark, tables_dir), "draw_amount", 10, 2000, "ID", SEED)


def choice_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """customers plus draw_choice, Male or Female per ID."""
    return with_choice(load_customers(spark, tables_dir), "draw_choice", ["Male", "Female"], "ID", SEED)


def letters_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """customers plus draw_name, 10 to 20 random ASCII letters per ID."""
    return with_letters(load_customers(spark, tables_dir), "draw_name", 10, 20, "ID", SEED)


def id_range_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids 1..n with n the customers row count."""
    return id_range(spark, load_customers(spark, tables_dir).count(), "id")


# ---------------------------------------------------------------------------------
# Samples and draws


def sample_flag(customers: DataFrame, p: float = 0.02, seed: int = SEED, name: str = "infected") -> DataFrame:
    """Every customers row with ``yes`` when its ID is in a p-sample of the distinct IDs.

    The sample keeps an ID when its keyed draw is below p. Because the draw depends on
    the ID alone, membership in the sample is that same predicate on each row: the
    "sample, then flag by a join" plan reduces to one projection with no shuffle.
    """
    hit = sampled_flag(p, [F.col("ID")], seed, "infected")
    return customers.withColumn(name, F.when(hit, F.lit("yes")).otherwise(F.lit("no")))


def customers_sample_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag customers rows by a 2% sample of their IDs."""
    return sample_flag(load_customers(spark, tables_dir), 0.02, SEED)


def sampled_purchases(customers: DataFrame, purchases: DataFrame, p: float = 0.02,
                      seed: int = SEED) -> DataFrame:
    """Purchases of the customers whose IDs are in the p-sample of ``sample_flag``.

    The sample predicate is applied to CustID before the join, so only about p of the
    purchases reach the shuffle; the semi join then keeps CustIDs that are customers.
    """
    hit_c = sampled_flag(p, [F.col("ID")], seed, "infected")
    hit_p = sampled_flag(p, [F.col("CustID")], seed, "infected")
    sampled_ids = customers.where(hit_c)
    return with_members(purchases.where(hit_p), sampled_ids, on="CustID", member_key="ID")


def sampled_customer_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase of a 2% ID sample of customers."""
    return sampled_purchases(load_customers(spark, tables_dir), load_purchases(spark, tables_dir))


def purchases_bernoulli_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases kept with probability 0.02, decided once per TransID."""
    return bernoulli_sample(load_purchases(spark, tables_dir), 0.02, "TransID", SEED, tag="sample")


def draw_rows_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """300 customers rows drawn uniformly with replacement, numbered by draw_id."""
    return draw_rows(load_customers(spark, tables_dir), 300, SEED)


def assign_foreign_key_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases with CustID replaced by the ID of a uniformly drawn customers row."""
    return assign_foreign_key(load_purchases(spark, tables_dir), load_customers(spark, tables_dir),
                              child_key="TransID", parent_key="ID", name="CustID", seed=SEED)


def purchases_reassign_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases whose orphan CustIDs are replaced by drawn customers IDs."""
    return reassign_orphans(load_purchases(spark, tables_dir), load_customers(spark, tables_dir),
                            child_key="TransID", fk="CustID", parent_key="ID", seed=SEED)


# ---------------------------------------------------------------------------------
# Key checks between purchases and customers


def fanout(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Purchases per distinct customer ID, 0 for none; unknown CustIDs are not counted.

    Purchases are counted per CustID first (partial aggregation absorbs the hot
    customer), then joined to the distinct IDs.
    """
    counts = (purchases.where(F.col("CustID").isNotNull()).groupBy(F.col("CustID").alias("ID"))
              .agg(F.count(F.lit(1)).alias("purchases")))
    ids = customers.select("ID").where(F.col("ID").isNotNull()).distinct()
    return (ids.join(counts, "ID", "left")
            .select("ID", F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases")))


def fk_fanout_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases per customer ID, customers without purchases included."""
    return fanout(load_customers(spark, tables_dir), load_purchases(spark, tables_dir))


def purchases_orphan_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases whose CustID is null or matches no customers row."""
    return without_members(load_purchases(spark, tables_dir), load_customers(spark, tables_dir),
                           on="CustID", member_key="ID")


def customers_without_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers rows that no purchase names."""
    return without_members(load_customers(spark, tables_dir), load_purchases(spark, tables_dir),
                           on="ID", member_key="CustID")


def purchases_known_customer_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases flagged yes when CustID is a known customer ID."""
    return flag_membership(load_purchases(spark, tables_dir), load_customers(spark, tables_dir),
                           on="CustID", name="has_customer", member_key="ID")


def customers_purchase_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers flagged yes when some purchase names their ID."""
    return flag_membership(load_customers(spark, tables_dir), load_purchases(spark, tables_dir),
                           on="ID", name="has_purchase", member_key="CustID")


def purchase_customers_distinct_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HLL estimate of the number of distinct non-null CustIDs."""
    return approx_distinct(load_purchases(spark, tables_dir), "CustID", name="customers_estimate")


# ---------------------------------------------------------------------------------
# Text and CSV output


def render_customers(customers: DataFrame) -> DataFrame:
    """Customers rows as unquoted comma lines with two-decimal Salary."""
    return render_records(customers, CUSTOMER_COLUMNS, decimals=("Salary",))


def render_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers rendered as comma-joined text lines."""
    return render_customers(load_customers(spark, tables_dir))


def write_customers(df: DataFrame, out: str) -> None:
    """Customers as CSV: header, CRLF, minimal quoting, Salary in shortest text."""
    write_csv(df.select(*CUSTOMER_COLUMNS), out, shortest=("Salary",))


def write_purchases(df: DataFrame, out: str, order_by: tuple[str, ...] = ()) -> None:
    """Purchases as CSV: header, CRLF, minimal quoting, TransTotal in shortest text."""
    write_csv(df.select(*PURCHASE_COLUMNS), out, ("TransTotal",), order_by)


def write_customers_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers written as CSV; the data records read back as text."""
    out = new_output_folder(spark, "write_customers_csv")
    write_customers(load_customers(spark, tables_dir), out)
    return read_csv_records(spark, out, CUSTOMERS_HEADER)


def write_purchases_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases written as CSV; the data records read back as text."""
    out = new_output_folder(spark, "write_purchases_csv")
    write_purchases(load_purchases(spark, tables_dir), out)
    return read_csv_records(spark, out, PURCHASES_HEADER)


def purchases_file_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases written as CSV in TransID order; the records read back with their position over all files."""
    out = new_output_folder(spark, "purchases_file_sorted")
    write_purchases(load_purchases(spark, tables_dir), out, ("TransID",))
    columns = ", ".join(f"{c} STRING" for c in PURCHASE_COLUMNS)
    records = read_csv(spark, out, columns, multi_line=True, line_end="\r\n")
    return number_lines(records, csv_record([F.col(c) for c in PURCHASE_COLUMNS])).withColumnRenamed("line_no", "position")


def read_customers(spark: SparkSession, path: str, multi_line: bool = False, line_end: str | None = None) -> DataFrame:
    """Typed customers from CSV files with a header (see ``read_csv`` for the options)."""
    return read_csv(spark, path, CUSTOMERS_DDL, multi_line, line_end)


def read_purchases(spark: SparkSession, path: str, multi_line: bool = False, line_end: str | None = None) -> DataFrame:
    """Typed purchases from CSV files with a header (see ``read_csv`` for the options)."""
    return read_csv(spark, path, PURCHASES_DDL, multi_line, line_end)


# ---------------------------------------------------------------------------------
# Generators and the retail build


def customers(spark: SparkSession, n: int = 50, seed: int | None = None, method: str = "md5") -> DataFrame:
    """n customers: ID 1..n, Name of 10..20 letters, Age 18..100, CountryCode 1..500,
    Salary uniform on [100, 10,000,000] in cents; each drawn from (seed, tag, ID)."""
    seed = new_seed() if seed is None else seed
    df = id_range(spark, n, "ID")
    df = with_letters(df, "Name", 10, 20, "ID", seed, tag="customers.Name", method=method)
    df = with_uniform_int(df, "Age", 18, 100, "ID", seed, tag="customers.Age", method=method)
    df = with_uniform_int(df, "CountryCode", 1, 500, "ID", seed, tag="customers.CountryCode", method=method)
    return with_uniform_decimal(df, "Salary", 100, 10_000_000, "ID", seed, tag="customers.Salary",
                                method=method)


def purchases(parents: DataFrame, n: int = 300, seed: int | None = None, method: str = "md5") -> DataFrame:
    """n purchases: TransID 1..n, CustID the ID of a uniformly drawn ``parents`` row,
    TransTotal uniform on [10, 2000] in cents, TransNumItems 1..15, TransDesc of 20..50
    letters. No parents while n > 0 is an error."""
    seed = new_seed() if seed is None else seed
    spark = parents.sparkSession
    # The draws run where the ids are made, in evenly sized range partitions; the key
    # join comes last, so its output partitioning never limits the costly letters.
    df = id_range(spark, n, "TransID")
    df = df.select("TransID", uniform_cents(seed, "purchases.TransTotal", [F.col("TransID")], 10, 2000, method)
                   .alias("TransTotal"))
    df = with_uniform_int(df, "TransNumItems", 1, 15, "TransID", seed, tag="purchases.TransNumItems",
                          method=method)
    df = with_letters(df, "TransDesc", 20, 50, "TransID", seed, tag="purchases.TransDesc", method=method)
    df = assign_foreign_key(df, parents, child_key="TransID", parent_key="ID", name="CustID", seed=seed,
                            tag="purchases.CustID")
    return df.select(*PURCHASE_COLUMNS)


def customers_file_generate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As many customers as the customers table has rows, written as CSV and read back."""
    n = load_customers(spark, tables_dir).count()
    out = new_output_folder(spark, "customers_file_generate")
    write_customers(customers(spark, n, SEED), out)
    return read_customers(spark, out)


def purchases_file_generate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases tied to the customers table's rows, written as CSV and read back."""
    n = load_purchases(spark, tables_dir).count()
    out = new_output_folder(spark, "purchases_file_generate")
    write_purchases(purchases(load_customers(spark, tables_dir), n, SEED), out)
    return read_purchases(spark, out)


def retail_build_job(spark: SparkSession, out: str, n_customers: int = 50, n_purchases: int = 300,
                     seed: int | None = None) -> None:
    """Write customers, then purchases drawn from the customers just written."""
    seed = new_seed() if seed is None else seed
    write_customers(customers(spark, n_customers, seed), out + "/customers")
    written = read_customers(spark, out + "/customers")
    write_purchases(purchases(written, n_purchases, seed), out + "/purchases")
    log.info("wrote %d customers and %d purchases under %s", n_customers, n_purchases, out)


def retail_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build both CSV files; return purchases joined to their customers."""
    n_c = load_customers(spark, tables_dir).count()
    n_p = load_purchases(spark, tables_dir).count()
    out = new_output_folder(spark, "retail_build")
    retail_build_job(spark, out, n_c, n_p, SEED)
    c = read_customers(spark, out + "/customers")
    p = read_purchases(spark, out + "/purchases")
    return p.join(c.withColumnRenamed("ID", "CustID"), "CustID").select(
        *PURCHASE_COLUMNS, "Name", "Age", "CountryCode", "Salary")


# ---------------------------------------------------------------------------------
# Clean loads


def customers_ingest_job(export: DataFrame, out: str, quarantine_out: str) -> None:
    """Write the clean customers table and its quarantine, replacing earlier loads."""
    refuse_input_target(out, export)
    refuse_input_target(quarantine_out, export)
    with computed_once(check_customers(export)) as checked:
        split = split_with_conflicts(checked, "ID", CUSTOMER_COLUMNS)
        split.good.write.mode("overwrite").parquet(out)
        split.quarantine.write.mode("overwrite").parquet(quarantine_out)


def customers_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean customers (unique ID, domains checked), read back from the written table."""
    out = new_output_folder(spark, "customers_ingest")
    customers_ingest_job(load_customers(spark, tables_dir), out + "/customers", out + "/quarantine")
    return spark.read.parquet(out + "/customers")


def purchases_ingest_job(export: DataFrame, known: DataFrame, out: str, quarantine_out: str) -> None:
    """Write the clean purchases table (known customers only) and its quarantine."""
    refuse_input_target(out, export, known)
    refuse_input_target(quarantine_out, export, known)
    with computed_once(check_purchases(export, known)) as checked:
        split = split_with_conflicts(checked, "TransID", PURCHASE_COLUMNS)
        split.good.write.mode("overwrite").parquet(out)
        split.quarantine.write.mode("overwrite").parquet(quarantine_out)


def purchases_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean purchases (unique TransID, known CustID), read back from the written table."""
    out = new_output_folder(spark, "purchases_ingest")
    purchases_ingest_job(load_purchases(spark, tables_dir), load_customers(spark, tables_dir),
                         out + "/purchases", out + "/quarantine")
    return spark.read.parquet(out + "/purchases")


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the tables customers and purchases.
# Uniform row draws number the parent rows by a hash of their content.

_CUSTOMER_COLS = "ID, Name, Age, CountryCode, Salary"
_PURCHASE_COLS = "TransID, CustID, TransTotal, TransNumItems, TransDesc"


def _sample(key: str) -> str:
    return f"{sql.u(SEED, 'infected', key)} < 0.02"


def _key_index(table: str, key: str) -> str:
    """CTEs kx (key, m, start) and kn (total) numbering the rows of ``table`` by key."""
    return (f"kc AS (SELECT {key} AS k, count(*) AS m FROM {table} GROUP BY {key}), "
            f"kx AS (SELECT k, m, coalesce(sum(m) OVER (ORDER BY {sql.h(SEED, 'bucket', sql.content('k'))}, k NULLS FIRST ROWS BETWEEN "
            f"UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start FROM kc), "
            f"kn AS (SELECT sum(m) AS total FROM kc)")


def _generated_customers(n: str) -> str:
    return (f"SELECT ID, {sql.letters(SEED, 'customers.Name', 'ID', 10, 20)} AS Name, "
            f"{sql.uniform_int(SEED, 'customers.Age', 'ID', 18, 100)} AS Age, "
            f"{sql.uniform_int(SEED, 'customers.CountryCode', 'ID', 1, 500)} AS CountryCode, "
            f"{sql.cents(SEED, 'customers.Salary', 'ID', 100, 10_000_000)} AS Salary "
            f"FROM (SELECT unnest(range(1, {n} + 1)) AS ID)")


def _generated_purchases(parents: str, n: str) -> str:
    return (f"WITH {_key_index(parents, 'ID')}, "
            f"d AS (SELECT TransID, {sql.h(SEED, 'purchases.CustID', 'TransID')} % (SELECT total FROM kn) AS pos "
            f"FROM (SELECT unnest(range(1, {n} + 1)) AS TransID)) "
            f"SELECT TransID, kx.k AS CustID, "
            f"{sql.cents(SEED, 'purchases.TransTotal', 'TransID', 10, 2000)} AS TransTotal, "
            f"{sql.uniform_int(SEED, 'purchases.TransNumItems', 'TransID', 1, 15)} AS TransNumItems, "
            f"{sql.letters(SEED, 'purchases.TransDesc', 'TransID', 20, 50)} AS TransDesc "
            f"FROM d JOIN kx ON d.pos >= kx.start AND d.pos < kx.start + kx.m")


DRAW_INT_SQL = f"SELECT *, {sql.uniform_int(SEED, 'draw_int', 'ID', 1, 15)} AS draw_int FROM customers"

DRAW_AMOUNT_SQL = f"SELECT *, {sql.cents(SEED, 'draw_amount', 'ID', 10, 2000)} AS draw_amount FROM customers"

DRAW_CHOICE_SQL = (f"SELECT *, CASE {sql.h(SEED, 'draw_choice', 'ID')} % 2 WHEN 0 THEN 'Male' ELSE 'Female' END "
                   f"AS draw_choice FROM customers")

DRAW_NAME_SQL = f"SELECT *, {sql.letters(SEED, 'draw_name', 'ID', 10, 20)} AS draw_name FROM customers"

CUSTOMER_ROW_IDS_SQL = "SELECT unnest(range(1, (SELECT count(*) FROM customers) + 1)) AS id"

CUSTOMERS_SAMPLE_FLAGGED_SQL = (f"SELECT *, CASE WHEN {_sample('ID')} THEN 'yes' ELSE 'no' END AS infected "
                                f"FROM customers")

SAMPLED_CUSTOMERS_PURCHASES_SQL = (f"SELECT * FROM purchases WHERE CustID IN "
                                   f"(SELECT ID FROM customers WHERE {_sample('ID')})")

PURCHASES_SAMPLE_SQL = f"SELECT * FROM purchases WHERE {sql.u(SEED, 'sample', 'TransID')} < 0.02"

CUSTOMER_DRAWS_SQL = f"""
WITH rc AS (SELECT {_CUSTOMER_COLS}, count(*) AS m FROM customers GROUP BY ALL),
rx AS (SELECT *, coalesce(sum(m) OVER (ORDER BY {sql.h(SEED, 'bucket', sql.content(*_CUSTOMER_COLS.split(', ')))},
         ID NULLS FIRST, Name NULLS FIRST, Age NULLS FIRST,
         CountryCode NULLS FIRST, Salary NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
         AS start FROM rc),
d AS (SELECT draw_id, {sql.h(SEED, 'draw', 'draw_id')} % (SELECT sum(m) FROM rc) AS pos
      FROM (SELECT unnest(range(1, 301)) AS draw_id))
SELECT draw_id, {_CUSTOMER_COLS} FROM d JOIN rx ON d.pos >= rx.start AND d.pos < rx.start + rx.m
"""

PURCHASES_DRAWN_CUSTOMER_SQL = f"""
WITH {_key_index('customers', 'ID')},
d AS (SELECT *, {sql.h(SEED, 'CustID', 'TransID')} % (SELECT total FROM kn) AS pos FROM purchases)
SELECT TransID, kx.k AS CustID, TransTotal, TransNumItems, TransDesc
FROM d JOIN kx ON d.pos >= kx.start AND d.pos < kx.start + kx.m
"""

PURCHASES_REPAIRED_SQL = f"""
WITH {_key_index('customers', 'ID')},
d AS (SELECT *, CASE WHEN CustID IS NULL OR CustID NOT IN (SELECT ID FROM customers)
                     THEN {sql.h(SEED, 'CustID', 'TransID')} % (SELECT total FROM kn) END AS pos
      FROM purchases)
SELECT TransID, CASE WHEN pos IS NULL THEN CustID ELSE kx.k END AS CustID,
       TransTotal, TransNumItems, TransDesc
FROM d LEFT JOIN kx ON d.pos >= kx.start AND d.pos < kx.start + kx.m
"""

CUSTOMER_FANOUT_SQL = """
SELECT c.ID, CAST(count(p.CustID) AS BIGINT) AS purchases
FROM (SELECT DISTINCT ID FROM customers) c LEFT JOIN purchases p ON p.CustID = c.ID
GROUP BY c.ID
"""

ORPHAN_PURCHASES_SQL = """
SELECT * FROM purchases p WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.ID = p.CustID)
"""

CUSTOMERS_WITHOUT_PURCHASES_SQL = """
SELECT * FROM customers c WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.CustID = c.ID)
"""

PURCHASES_KNOWN_CUSTOMER_SQL = """
SELECT p.*, CASE WHEN EXISTS (SELECT 1 FROM customers c WHERE c.ID = p.CustID) THEN 'yes' ELSE 'no' END
       AS has_customer
FROM purchases p
"""

CUSTOMERS_HAS_PURCHASE_SQL = """
SELECT c.*, CASE WHEN EXISTS (SELECT 1 FROM purchases p WHERE p.CustID = c.ID) THEN 'yes' ELSE 'no' END
       AS has_purchase
FROM customers c
"""

RENDERED_CUSTOMERS_SQL = """
SELECT concat_ws(',', coalesce(CAST(ID AS VARCHAR), ''), coalesce(Name, ''), coalesce(CAST(Age AS VARCHAR), ''),
                 coalesce(CAST(CountryCode AS VARCHAR), ''), coalesce(CAST(Salary AS VARCHAR), '')) AS value
FROM customers
"""

CUSTOMERS_CSV_RECORDS_SQL = (
    "SELECT " + " || ',' || ".join([sql.csv_field("ID"), sql.csv_field("Name"), sql.csv_field("Age"),
                                     sql.csv_field("CountryCode"), sql.csv_field(sql.shortest("Salary"))])
    + " AS value FROM customers")

_PURCHASE_RECORD = " || ',' || ".join([sql.csv_field("TransID"), sql.csv_field("CustID"),
                                       sql.csv_field(sql.shortest("TransTotal")), sql.csv_field("TransNumItems"),
                                       sql.csv_field("TransDesc")])
PURCHASES_CSV_RECORDS_SQL = f"SELECT {_PURCHASE_RECORD} AS value FROM purchases"

SORTED_PURCHASES_SQL = f"""
SELECT row_number() OVER (ORDER BY TransID, encode(value)) AS position, value
FROM (SELECT TransID, {_PURCHASE_RECORD} AS value FROM purchases)
"""

GENERATED_CUSTOMERS_SQL = _generated_customers("(SELECT count(*) FROM customers)")

GENERATED_PURCHASES_SQL = _generated_purchases("customers", "(SELECT count(*) FROM purchases)")

RETAIL_BUILD_SQL = f"""
WITH gc AS ({_generated_customers("(SELECT count(*) FROM customers)")}),
gp AS ({_generated_purchases("gc", "(SELECT count(*) FROM purchases)")})
SELECT gp.*, gc.Name, gc.Age, gc.CountryCode, gc.Salary FROM gp JOIN gc ON gp.CustID = gc.ID
"""

CLEAN_CUSTOMERS_SQL = f"""
WITH v AS (
  SELECT DISTINCT {_CUSTOMER_COLS} FROM customers
  WHERE ID IS NOT NULL AND Name IS NOT NULL AND Age IS NOT NULL AND CountryCode IS NOT NULL
    AND Salary IS NOT NULL AND regexp_full_match(Name, '[a-zA-Z]{{10,20}}')
    AND Age BETWEEN 18 AND 100 AND CountryCode BETWEEN 1 AND 500 AND Salary BETWEEN 100 AND 10000000
)
SELECT * FROM v WHERE ID IN (SELECT ID FROM v GROUP BY ID HAVING count(*) = 1)
"""

CLEAN_PURCHASES_SQL = f"""
WITH v AS (
  SELECT DISTINCT {_PURCHASE_COLS} FROM purchases
  WHERE TransID IS NOT NULL AND CustID IS NOT NULL AND TransTotal IS NOT NULL
    AND TransNumItems IS NOT NULL AND TransDesc IS NOT NULL
    AND CustID IN (SELECT ID FROM customers)
    AND TransTotal BETWEEN 10 AND 2000 AND TransNumItems BETWEEN 1 AND 15
    AND regexp_full_match(TransDesc, '[a-zA-Z]{{20,50}}')
)
SELECT * FROM v WHERE TransID IN (SELECT TransID FROM v GROUP BY TransID HAVING count(*) = 1)
"""
