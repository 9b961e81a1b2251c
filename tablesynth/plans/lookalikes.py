"""Made-up customers and purchases that are distributed like given ones.

What is learned are counts of values and ranges of values, whose number depends on the columns'
domains and not on the rows. New rows are made from their ids alone: a draw, or the id's place in
a shuffled order, is looked up among the counts. So no given row is sorted or joined to a new one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesynth.functions.draws import keyed_hash, new_seed
from tablesynth.operators.columns import id_range, with_letters
from tablesynth.operators.numbering import broadcast_if_small, running_totals
from tablesynth.operators.validation import (CUSTOMER_COLUMNS, PURCHASE_COLUMNS, check_customers, check_purchases,
                                             merge_by_key, unusable)
from tablesynth.plans.retail import (SEED, load_customers, load_purchases, read_customers, read_purchases,
                                     write_customers, write_purchases)
from tablesynth.sources.files import refuse_input_target
from tablesynth.sources.storage import computed_once, new_output_folder, written

#: Least and greatest amounts, in cents.
SALARY = (100_00, 10_000_000_00)
TOTAL = (10_00, 2_000_00)
#: Leading binary digits that amounts of one range share: a range is at most 1/32 of its amounts wide.
DIGITS = 6


@dataclass(frozen=True)
class Shuffle:
    """A one-to-one map of 0..n-1 onto itself, computed for a single number, as is its inverse."""

    n: int
    factor: int
    shift: int

    @staticmethod
    def seeded(n: int, seed: int) -> Shuffle:
        """Neighbours land about 0.6 n apart, at a distance that depends on the seed."""
        factor = max(int(n * 0.618) - seed % (n // 50 + 1), 1)
        while math.gcd(factor, n) != 1:
            factor += 1
        return Shuffle(n, factor, seed * 7919 % max(n, 1))

    def _linear(self, at: Column, factor: int, shift: int) -> Column:
        # Products of two row numbers can exceed 64 bits.
        product = at.cast("decimal(18,0)") * F.lit(factor).cast("decimal(18,0)") + F.lit(shift).cast("decimal(18,0)")
        return (product % F.lit(max(self.n, 1)).cast("decimal(18,0)")).cast("bigint")

    def place(self, at: Column) -> Column:
        return self._linear(at, self.factor, self.shift)

    def origin(self, place: Column) -> Column:
        back = pow(self.factor, -1, self.n) if self.n > 1 else 0
        return self._linear(place, back, -self.shift * back % max(self.n, 1))


def amount_range(amount: Column, domain: tuple[int, int]) -> tuple[Column, Column]:
    """Ends, in cents, of the range that holds an amount; no range crosses a tenth of the domain."""
    least, most = domain
    cents, tenth = (amount * 100).cast("bigint"), (most - least) // 10
    free = F.greatest(F.length(F.bin(cents)) - DIGITS, F.lit(0))
    width = F.call_function("shiftleft", F.lit(1).cast("bigint"), free)
    start = cents - cents % width
    part = F.least(F.call_function("div", cents - least, F.lit(tenth)), F.lit(9))
    part_end = F.when(part == 9, most).otherwise(least + (part + 1) * tenth - 1)
    return F.greatest(start, least + part * tenth), F.least(start + width - 1, part_end)


def counted(rows: DataFrame, **columns: Column) -> DataFrame:
    """How often each combination of the columns occurs, as n."""
    return rows.groupBy(*[c.alias(name) for name, c in columns.items()]).agg(F.count("*").alias("n"))


def looked_up(rows: DataFrame, place: Column, counts: DataFrame, amount: str = "n") -> DataFrame:
    """Each row with the columns of the counts that its place falls on, once ``amount`` is laid end to end.

    The line is cut into as many blocks as there are counts, and a place is compared with those
    that touch its block. ``_first`` is where a count begins. Places are below the amounts' sum.
    """
    columns = [c for c in counts.columns if c != amount]
    laid = running_totals(counts.where(F.col(amount) > 0), columns, amount, "_first", "_number")
    size, total = laid.agg(F.count("*"), F.sum(amount)).first()
    block = lambda at: F.call_function("div", at, F.lit(int(total or 0) // max(size, 1) + 1).cast("bigint"))
    end = F.col("_first") + F.col(amount)
    pieces = laid.select(*columns, "_first", end.alias("_end"), F.explode(F.sequence(block(F.col("_first")), block(end - 1))).alias("_block"))
    placed = rows.withColumn("_at", place).withColumn("_in", block(F.col("_at")))
    hit = (F.col("_in") == F.col("_block")) & (F.col("_at") >= F.col("_first")) & (F.col("_at") < F.col("_end"))
    return placed.join(broadcast_if_small(pieces), hit).drop("_in", "_block", "_end")


def _amount(seed: int, tag: str, key: str, precision: int) -> Column:
    """An amount between the cents ``least`` and ``most``, both included."""
    cents = F.col("least") + keyed_hash(seed, tag, key) % (F.col("most") - F.col("least") + 1)
    return (cents.cast("decimal(12,0)") / 100).cast(f"decimal({precision},2)")


def lookalikes(customers: DataFrame, purchases: DataFrame, seed: int | None = None) -> tuple[DataFrame, DataFrame]:
    """As many new customers and purchases as given ones, with ids from 1.

    Exactly as many new customers as given ones have any number of purchases. Age with Salary,
    CountryCode, and TransNumItems with TransTotal are drawn as often as they are found; salaries
    and totals are drawn evenly within a narrow range of amounts. Nothing else that the tables may
    hold, such as a link between a customer's salary and purchases, is carried over. Ids of the given
    customers are unique and every purchase names one of them. Empty tables give empty tables.
    """
    seed = new_seed() if seed is None else seed
    spark = customers.sparkSession
    n_customers, n_purchases = customers.count(), purchases.count()
    drawn = lambda tag, key, n: keyed_hash(seed, f"lookalike.{tag}", key) % max(n, 1)

    least, most = amount_range(F.col("Salary"), SALARY)
    new = id_range(spark, n_customers, "ID")
    new = looked_up(new, drawn("Age", "ID", n_customers), counted(customers, Age=F.col("Age"), least=least, most=most)).drop("_first", "_at")
    new = new.withColumn("Salary", _amount(seed, "lookalike.Salary", "ID", 10)).drop("least", "most")
    new = looked_up(new, drawn("CountryCode", "ID", n_customers), counted(customers, CountryCode=F.col("CountryCode")))
    new = with_letters(new, "Name", 10, 20, "ID", seed, tag="lookalike.Name").select(*CUSTOMER_COLUMNS)

    least, most = amount_range(F.col("TransTotal"), TOTAL)
    sold = id_range(spark, n_purchases, "TransID")
    sold = looked_up(sold, drawn("TransTotal", "TransID", n_purchases), counted(purchases, TransNumItems=F.col("TransNumItems"), least=least, most=most)).drop("_first", "_at")
    sold = sold.withColumn("TransTotal", _amount(seed, "lookalike.TransTotal", "TransID", 6)).drop("least", "most")
    # Buyers stand in a shuffled order by their number of purchases, and so do the purchases: a
    # purchase's place among those of buyers with as many tells which buyer it belongs to.
    buyers = counted(purchases.groupBy("CustID").agg(F.count("*").alias("each")), each=F.col("each"))
    ranked = running_totals(buyers, ["each"], "n", "buyers_before").select("each", "buyers_before", (F.col("each") * F.col("n")).alias("sold"))
    sold = looked_up(sold, Shuffle.seeded(n_purchases, seed).place(F.col("TransID") - 1), ranked, "sold")
    buyer = F.col("buyers_before") + F.call_function("div", F.col("_at") - F.col("_first"), F.col("each"))
    sold = sold.withColumn("CustID", Shuffle.seeded(n_customers, seed).origin(buyer) + 1)
    return new, with_letters(sold, "TransDesc", 20, 50, "TransID", seed, tag="lookalike.TransDesc").select(*PURCHASE_COLUMNS)


def learned_from(checked: DataFrame, key: str, columns: list[str], learned: list[str]) -> tuple[DataFrame, DataFrame]:
    """(clean records, conflicting keys) of checked rows, merged once; records have their key and the learned columns."""
    merged = merge_by_key(checked.where(F.col("reason").isNull()), key, columns)
    merged = written(merged.select(key, *[F.col("__least")[c].alias(c) for c in learned], "__same"), "merged")
    return merged.where("__same").drop("__same"), broadcast_if_small(merged.where("not __same").select(key))


def lookalike_job(customers: DataFrame, purchases: DataFrame, out: str, quarantine_out: str, seed: int | None = None) -> None:
    """Write made-up customers, then purchases, as CSV, and the given rows that nothing was learned from."""
    for target in (out, quarantine_out):
        refuse_input_target(target, customers, purchases)
    with computed_once(check_customers(customers)) as checked, computed_once(check_purchases(purchases, customers)) as sold:
        buyers, unclear_buyers = learned_from(checked, "ID", CUSTOMER_COLUMNS, ["Age", "CountryCode", "Salary"])
        sales, unclear_sales = learned_from(sold, "TransID", PURCHASE_COLUMNS, ["CustID", "TransTotal", "TransNumItems"])
        # Few customers are in quarantine as a rule, so purchases are looked up among these and not among all others.
        lost = broadcast_if_small(sales.select("CustID").distinct().join(buyers, F.col("CustID") == F.col("ID"), "left_anti"))
        orphans = sold.where(F.col("reason").isNull()).join(lost, "CustID", "left_semi").join(unclear_sales, "TransID", "left_anti").select(*PURCHASE_COLUMNS).distinct()
        unusable(checked, unclear_buyers, "ID", CUSTOMER_COLUMNS).write.mode("overwrite").parquet(f"{quarantine_out}/customers")
        (unusable(sold, unclear_sales, "TransID", PURCHASE_COLUMNS).unionByName(orphans.withColumn("reason", F.lit("customer in quarantine")))
         .write.mode("overwrite").parquet(f"{quarantine_out}/purchases"))
    new_customers, new_purchases = lookalikes(buyers, written(sales.join(lost, "CustID", "left_anti"), "sales"), seed)
    write_customers(new_customers, f"{out}/customers")
    write_purchases(new_purchases, f"{out}/purchases")


def retail_lookalike_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From both raw exports to made-up files like them; each purchase with its customer, and customers without any."""
    out = new_output_folder(spark, "retail_lookalike_build")
    lookalike_job(load_customers(spark, tables_dir), load_purchases(spark, tables_dir), out + "/files", out + "/quarantine", SEED)
    sold = read_purchases(spark, out + "/files/purchases").withColumnRenamed("CustID", "ID")
    return read_customers(spark, out + "/files/customers").join(sold, "ID", "left").select(
        *CUSTOMER_COLUMNS, "TransID", "TransTotal", "TransNumItems", "TransDesc")
