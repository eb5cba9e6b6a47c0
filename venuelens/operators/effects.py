"""How attributes go with success, and how long businesses last, with fair comparisons."""

from __future__ import annotations

import math
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelens.schemas import FLAGS
from venuelens.sources.storage import fresh_workspace, stage

#: Flags whose combinations are added up in one step; a row gives at most 2 ** FLAGS_A_STEP rows.
FLAGS_A_STEP = 6
#: Combinations of flags that are compared together with all others nearby.
CELLS_A_PART = 100
#: Combinations of flags for which one task finds the most similar ones.
CELLS_A_TASK = 1_000


def business_survival(span: DataFrame) -> DataFrame:
    """Per price range, the share of businesses still open after each number of days at which one closes.

    ``span`` has pricerange, open and days_open. Businesses that are still open count
    among those at risk for as long as they have been followed. They are counted by
    day first, so a price range never has more rows than there are days.
    """
    known = span.where("open IS NOT NULL AND days_open IS NOT NULL")
    days = known.groupBy("pricerange", F.col("days_open").alias("days"))
    days = days.agg(F.count("*").alias("followed"), F.count_if(~F.col("open")).alias("closed"))
    onwards = Window.partitionBy("pricerange").orderBy(F.desc("days"))
    days = days.withColumn("at_risk", F.sum("followed").over(onwards)).where("closed > 0")
    until = Window.partitionBy("pricerange").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    survival = F.product(1 - F.col("closed") / F.col("at_risk")).over(until)
    return days.select("pricerange", "days", "at_risk", "closed", survival.alias("survival"))


def _flag_bits(flags: list[str]) -> Column:
    """The flags that are 1, one bit each."""
    return reduce(lambda a, b: a + b, [F.when(F.col(name) == 1, 1 << i).otherwise(0) for i, name in enumerate(flags)])


def matched_flag_effect(fact: DataFrame, flags: list[str] | None = None) -> DataFrame:
    """Per flag: how much more often businesses with it succeed than the most similar ones nearby without it.

    Compared are businesses of the same postal code and price range that differ in
    the fewest other flags; ties all count. Equal businesses are counted once, as a
    combination of flags, so what is compared in a postal code is limited by the
    number of combinations and not by that of businesses. A postal code with many
    combinations is dealt out in parts, each of which meets all of its combinations.
    """
    flags = flags or FLAGS
    # As one value, a postal code and price range also equal others where one of them is null.
    cells = fact.groupBy(F.struct("zipcode", "pricerange").alias("nearby"), _flag_bits(flags).alias("bits"))
    cells = cells.agg(F.count("*").alias("n"), F.sum("success_class").alias("successes"))
    parts = F.ceil(F.count("*").over(Window.partitionBy("nearby")) / CELLS_A_PART)
    cells = stage(cells.withColumn("parts", parts), fresh_workspace(fact.sparkSession, "matches"))
    # Never a single one, which would also do all the sums that follow in one go and need memory for each.
    tasks = 2 + cells.count() // CELLS_A_TASK

    bits = F.array(*[F.lit(1 << i) for i in range(len(flags))])
    one = cells.withColumn("part", F.pmod(F.xxhash64("bits"), "parts")).repartition(tasks, "nearby", "part")
    one = one.withColumn("flag_bit", F.explode(F.filter(bits, lambda bit: F.col("bits").bitwiseAND(bit) != 0)))
    other = cells.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    other = other.select("nearby", "part", *[F.col(c).alias(f"other_{c}") for c in ("bits", "n", "successes")])
    # Each task looks up its own parts only, so no executor holds the combinations of all postal codes.
    other = other.repartition(tasks, "nearby", "part").hint("shuffle_hash")

    same = (one["nearby"] == other["nearby"]) & (one["part"] == other["part"])
    pairs = one.join(other, same & (F.col("other_bits").bitwiseAND(F.col("flag_bit")) == 0), "left")
    having = [one["nearby"], "bits", "n", "successes", "flag_bit"]
    differing = F.bit_count(F.col("bits").bitwiseXOR(F.col("other_bits"))).alias("differing")
    matches = pairs.groupBy(*having, differing).agg((F.sum("other_successes") / F.sum("other_n")).alias("share"))
    matches = matches.groupBy("nearby", *having[1:]).agg(F.min_by("share", "differing").alias("share"))
    found = F.col("share").isNotNull()
    effects = matches.groupBy("flag_bit").agg(
        F.sum(F.when(found, F.col("n")).otherwise(0)).alias("matched"),
        F.sum(F.when(found, 0).otherwise(F.col("n"))).alias("unmatched"),
        F.sum(F.when(found, F.col("successes") - F.col("n") * F.col("share"))).alias("gain"),
    )
    listed = fact.sparkSession.createDataFrame([(name, 1 << i) for i, name in enumerate(flags)], "flag string, flag_bit int")
    effects = listed.join(effects, "flag_bit", "left").fillna(0, ["matched", "unmatched"])
    return effects.select("flag", "matched", "unmatched", F.try_divide("gain", "matched").alias("effect"))


def resampling_draw(replicate: Column, key: Column, seed: int = 11) -> Column:
    """The draw of ``key`` in a replicate: a hash of both, as hexadecimal text."""
    return F.md5(F.concat_ws(":", F.lit(seed), replicate, key))


def draw_limits() -> list[str]:
    """The Poisson distribution with mean 1 as text: a draw before the k-th limit is a number of k at most.

    The first 8 digits of a draw count, and text of digits sorts like the numbers
    they stand for. Larger numbers than there are limits never occur in 32 bits.
    """
    chances = accumulate(math.exp(-1) / math.factorial(k) for k in range(20))
    limits = [math.ceil(chance * 2**32) for chance in chances]
    return [f"{limit:08x}" for limit in limits if limit < 2**32]


def resampling_weight(draw: Column) -> Column:
    """How often a key with this draw counts in a replicate: a Poisson number with mean 1."""
    limits = draw_limits()
    return F.coalesce(*[F.when(draw < limit, k) for k, limit in enumerate(limits)], F.lit(len(limits)))


def effect_intervals(fact: DataFrame, replicates: int = 200, flags: list[str] | None = None) -> DataFrame:
    """Per flag: its effect within postal codes, and where it lies in 95 % of ``replicates`` resamplings.

    A business weighs the same however rows are partitioned, as its weight comes from
    its id. Replicate 0 is the data as they are. All replicates are added up in one
    pass, in one row for each postal code and replicate.
    """
    flags = flags or FLAGS
    rows = fact.groupBy("business_id", "zipcode", "success_class", *flags).agg(F.count("*").alias("n"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(replicates))).alias("replicate"))
    # Rows that count zero times are told by their draw alone: a condition on the weight would hash each row several times.
    as_it_is = F.col("replicate") == 0
    rows = rows.withColumn("draw", resampling_draw(F.col("replicate"), F.col("business_id")))
    rows = rows.where(as_it_is | (F.col("draw") >= draw_limits()[0]))
    rows = rows.withColumn("w", F.col("n") * F.when(as_it_is, 1).otherwise(resampling_weight(F.col("draw"))))
    total, success = F.sum("w").alias("all"), F.sum(F.col("w") * F.col("success_class")).alias("all_successes")
    sums = [
        F.struct(
            F.sum(F.when(F.col(name) == 1, F.col("w")).otherwise(0)).alias("a"),
            F.sum(F.when(F.col(name) == 1, F.col("w") * F.col("success_class")).otherwise(0)).alias("successes"),
        ).alias(name)
        for name in flags
    ]
    areas = rows.groupBy("replicate", "zipcode").agg(total, success, *sums)
    each = F.array(*[F.struct(F.lit(name).alias("flag"), F.col(f"{name}.a"), F.col(f"{name}.successes")) for name in flags])
    areas = areas.select("replicate", "all", "all_successes", F.inline(each)).where("a > 0 AND a < all")
    b = F.col("all") - F.col("a")
    difference = F.col("successes") / F.col("a") - (F.col("all_successes") - F.col("successes")) / b
    weight = F.col("a") * b / F.col("all")
    effects = areas.groupBy("flag", "replicate").agg((F.sum(weight * difference) / F.sum(weight)).alias("effect"))
    resampled = F.when(F.col("replicate") > 0, F.col("effect"))
    intervals = effects.groupBy("flag").agg(
        F.max(F.when(F.col("replicate") == 0, F.col("effect"))).alias("effect"),
        F.count(resampled).alias("resamples"),
        F.percentile(resampled, F.array(F.lit(0.025), F.lit(0.975))).alias("ends"),
    )
    intervals = intervals.select("flag", "effect", "resamples", F.get("ends", F.lit(0)).alias("low"), F.get("ends", F.lit(1)).alias("high"))
    listed = fact.sparkSession.createDataFrame([(name,) for name in flags], "flag string")
    return listed.join(intervals, "flag", "left").fillna(0, ["resamples"])


def attribute_rules(fact: DataFrame, least_percent: int = 1, flags: list[str] | None = None) -> DataFrame:
    """Every combination of flags that ``least_percent`` of all businesses have, with its success share and lift.

    Businesses are counted by their exact combination first. Then a few flags at a
    time are given up in every possible way, after which each combination has the
    count of all that include it. There are never more rows than combinations.
    """
    flags = flags or FLAGS
    counts = fact.groupBy(_flag_bits(flags).alias("bits"))
    counts = counts.agg(F.count("*").alias("businesses"), F.sum("success_class").alias("successes"))
    for start in range(0, len(flags), FLAGS_A_STEP):
        some = [1 << i for i in range(start, min(start + FLAGS_A_STEP, len(flags)))]
        subsets = F.array(*[F.lit(sum(bit for k, bit in enumerate(some) if n >> k & 1)) for n in range(1 << len(some))])
        had = F.filter(subsets, lambda subset: F.col("bits").bitwiseAND(subset) == subset)
        fewer = counts.select("businesses", "successes", "bits", F.explode(had).alias("subset"))
        bits = (F.col("bits") - F.col("bits").bitwiseAND(F.lit(sum(some))) + F.col("subset")).alias("bits")
        counts = fewer.groupBy(bits).agg(F.sum("businesses").alias("businesses"), F.sum("successes").alias("successes"))
    counts = stage(counts, fresh_workspace(fact.sparkSession, "rules"))
    # The empty combination has all businesses.
    everyone = counts.where("bits = 0").select(F.col("businesses").alias("all"), F.col("successes").alias("all_successes"))
    common = counts.where("bits > 0").join(F.broadcast(everyone), F.col("businesses") * 100 >= F.col("all") * least_percent)
    names = [F.when(F.col("bits").bitwiseAND(1 << i) != 0, F.lit(name)) for i, name in enumerate(flags)]
    share = F.col("successes") / F.col("businesses")
    lift = F.try_divide(share, F.col("all_successes") / F.col("all"))
    return common.select(F.concat_ws("+", *names).alias("attributes"), "businesses", share.alias("success_share"), lift.alias("lift"))
