"""Sharding by balanced label propagation.

Documents that are linked (here: of equal text) should share a shard, and all
shards must stay the same size. Documents start dealt out evenly; in every round
each group of linked documents names the shards that hold most of it, and its
other members move there, as far as quotas let them: a shard takes as many
documents as it has room for, and two shards may always exchange equal numbers.
Groups that are still spread over more shards than they need are then placed anew,
the largest first, and documents without links fill the room that is left. Members
of a group are interchangeable, so a round moves counts per (group, shard), never
single rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorium.llm.shared import number_rows, small_side, whole_text
from sensorium.session import materialize

SHARDS = 40
ROUNDS = 12


def quotas(wanted: dict[tuple[int, int], int], room: list[int]) -> dict[tuple[int, int], int]:
    """How many documents may move from shard to shard, given how many want to.

    Opposite moves cancel out; moves beyond that use up the target's room.
    """
    room, allowed = list(room), {}
    for (source, target), n in sorted(wanted.items()):
        exchanged = min(n, wanted.get((target, source), 0))
        extra = min(n - exchanged, room[target])
        room[target] -= extra
        if exchanged + extra:
            allowed[source, target] = exchanged + extra
    return allowed


def propagate(cells: DataFrame, capacity: list[int], rounds: int = ROUNDS) -> DataFrame:
    """Move linked documents together. ``cells``: grp, size (of the group), shard, docs (of the group there)."""
    spark, shards = cells.sparkSession, len(capacity)
    cells = materialize(cells, "shard-cells")
    for _ in range(rounds):
        loads = {r["shard"]: r["docs"] for r in cells.groupBy("shard").agg(F.sum("docs").alias("docs")).collect()}
        liked = Window.partitionBy("grp").orderBy(F.desc("docs"), F.xxhash64("grp", "shard"), "shard")
        homes = F.ceil(F.col("size") / F.lit(max(1, min(capacity)))).cast("int")
        ranked = cells.withColumn("rank", F.row_number().over(liked)).withColumn("homes", F.least(homes, F.lit(shards)))
        away = ranked.where("rank > homes").withColumn("goal", F.expr("(rank - 1) % homes + 1"))
        home = ranked.where("rank <= homes").select("grp", F.col("rank").alias("goal"), F.col("shard").alias("target"))
        movers = materialize(away.join(home, ["grp", "goal"]).select("grp", "size", "shard", "target", "docs"), "shard-movers")
        wanted = {(r["shard"], r["target"]): r["docs"] for r in movers.groupBy("shard", "target").agg(F.sum("docs").alias("docs")).collect()}
        allowed = quotas(wanted, [capacity[t] - loads.get(t, 0) for t in range(shards)])
        if not allowed:
            break
        # At most one entry for each pair of shards.
        quota = spark.sql(f"SELECT * FROM VALUES {', '.join(f'({s}, {t}, {n}L)' for (s, t), n in allowed.items())} AS q(shard, target, quota)")
        queue = Window.partitionBy("shard", "target").orderBy(F.desc("docs"), "grp").rowsBetween(Window.unboundedPreceding, -1)
        going = (
            movers.join(F.broadcast(quota), ["shard", "target"])
            .withColumn("moved", F.least("docs", F.col("quota") - F.coalesce(F.sum("docs").over(queue), F.lit(0))))
            .where("moved > 0")
        )
        changed = cells.unionByName(going.select("grp", "size", "shard", (-F.col("moved")).alias("docs"))).unionByName(
            going.select("grp", "size", F.col("target").alias("shard"), F.col("moved").alias("docs"))
        )
        cells = materialize(changed.groupBy("grp", "size", "shard").agg(F.sum("docs").alias("docs")).where("docs > 0"), "shard-cells")
    return cells


def pack(counts: dict[int, int], room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Places for groups, given how many there are of each size, the largest first.

    A group goes where it leaves the least room; one that fits nowhere fills the
    emptiest shards, so fewer groups are split than there are shards. Returns (size,
    first, until, shard, docs): the groups of this size numbered first to until - 1
    each have docs documents in shard. The shards must have room for all.
    """
    room, places = list(room), []
    for size in sorted(counts, reverse=True):
        first = 0
        while first < counts[size]:
            n, rest = 1, size
            while rest:
                fitting = [t for t, free in enumerate(room) if free >= rest]
                shard = min(fitting, key=room.__getitem__) if fitting else room.index(max(room))
                if fitting and rest == size:
                    n = min(counts[size] - first, room[shard] // size)
                docs = min(rest, room[shard])
                places.append((size, first, first + n, shard, docs))
                room[shard] -= n * docs
                rest -= docs
            first += n
    return places


def settle(cells: DataFrame, capacity: list[int]) -> DataFrame:
    """Place groups anew that are in more shards than they need. Takes and returns cells as ``propagate`` does.

    If such groups do not all fit beside the others, all groups are placed anew,
    provided that this leaves fewer needless parts.
    """
    needed = F.ceil(F.col("size") / F.lit(max(1, max(capacity))))
    groups = materialize(cells.groupBy("grp", "size").agg((F.count("*") - needed).alias("extra")), "shard-spread")
    sizes = groups.groupBy("size", (F.col("extra") > 0).alias("cut")).agg(F.count("*").alias("n"), F.sum("extra").alias("extra")).collect()
    least = sum(r["extra"] for r in sizes)
    if not least:
        return cells
    cut = groups.where("extra > 0").select("grp")
    staying = cells.join(small_side(cut), "grp", "left_anti").groupBy("shard").agg(F.sum("docs").alias("docs")).collect()
    loads = {r["shard"]: r["docs"] for r in staying}
    chosen = None
    for everything in (False, True):
        counts = {}
        for r in sizes:
            if everything or r["cut"]:
                counts[r["size"]] = counts.get(r["size"], 0) + r["n"]
        places = pack(counts, [c if everything else c - loads.get(t, 0) for t, c in enumerate(capacity)])
        extra = sum(until - first for _, first, until, _, _ in places) - sum(n * -(-size // max(capacity)) for size, n in counts.items())
        if extra < least:
            least, chosen = extra, (everything, counts, places)
        if not least:
            break
    if chosen is None:
        return cells
    everything, counts, places = chosen
    begins, begin = {}, 0
    for size in sorted(counts):
        begins[size] = begin
        begin += counts[size]
    rows = ", ".join(f"({size}L, {begins[size] + first}L, {begins[size] + until}L, {shard}, {docs}L)" for size, first, until, shard, docs in places)
    table = cells.sparkSession.sql(f"SELECT * FROM VALUES {rows} AS p(size, first, until, shard, docs)")
    lifted = number_rows(groups.where(F.lit(everything) | (F.col("extra") > 0)).select("grp", "size"), ["size", "grp"])
    placed = lifted.join(F.broadcast(table), "size").where("position >= first AND position < until").select("grp", "size", "shard", "docs")
    kept = cells.limit(0) if everything else cells.join(small_side(cut), "grp", "left_anti")
    return materialize(kept.select("grp", "size", "shard", "docs").unionByName(placed), "shard-cells")


def balanced_shards(docs: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Put every document into one of ``shards`` shards whose row counts differ by at most one.

    ``docs`` needs doc_id (unique) and text; other columns are ignored. Documents
    of equal text (NULL counts as empty) are kept together where the sizes allow
    it; a group larger than a shard fills as few shards as it can. Returns
    doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, shard and slot (the
    document's gapless place in its shard, from 0). An empty table gives an
    empty result.
    """
    text = whole_text(docs["text"])
    facts = materialize(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 16).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
        ),
        "shard-facts",
    )
    total = facts.count()
    capacity = [total // shards + (t < total % shards) for t in range(shards)]
    numbered = number_rows(facts, ["digest", "doc_id"])
    groups = materialize(
        numbered.groupBy("digest").agg(F.min("position").alias("grp"), F.count("*").alias("n")).where("n > 1"), "shard-groups"
    )
    # All documents are dealt out by position, which fills every shard to its capacity.
    dealt = F.explode(F.sequence(F.lit(0), F.least(F.col("n"), F.lit(shards)) - 1)).alias("k")
    cells = groups.select("grp", F.col("n").alias("size"), dealt).select(
        "grp",
        "size",
        F.pmod(F.col("grp") + F.col("k"), F.lit(shards)).cast("int").alias("shard"),
        F.expr(f"(size - k - 1) div {shards} + 1").alias("docs"),
    )
    cells = settle(propagate(cells, capacity, rounds), capacity)
    own = Window.partitionBy("grp").orderBy("shard")
    until = cells.withColumn("until", F.sum("docs").over(own)).groupBy("grp").agg(F.array_sort(F.collect_list(F.struct("until", "shard"))).alias("parts"))
    homes = materialize(groups.join(until, "grp").select("digest", "grp", "parts"), "shard-homes")
    part = F.filter("parts", lambda p: p["until"] > F.col("position") - F.col("grp"))
    placed = numbered.join(small_side(homes), "digest", "left").select(
        "doc_id", "size", "text_crc32", F.coalesce(F.get(part, F.lit(0))["shard"], F.lit(-1)).alias("home")
    )
    ordered = number_rows(placed, ["home", "doc_id"])

    loads = {r["home"]: r["count"] for r in ordered.groupBy("home").count().collect()}
    # Where a home's documents begin in that order, and which places the unlinked ones (home -1) fill.
    start, free, begins, fills = loads.get(-1, 0), 0, [], []
    for t in range(shards):
        load = loads.get(t, 0)
        begins.append(start)
        start += load
        fills.append((free + capacity[t] - load, t, load - free))
        free += capacity[t] - load
    begin = F.get(F.array(*[F.lit(b).cast("long") for b in begins]), F.col("home"))
    places = F.array(*[F.struct(F.lit(u).cast("long").alias("until"), F.lit(t).alias("shard"), F.lit(s).cast("long").alias("shift")) for u, t, s in fills])
    place = F.get(F.filter(places, lambda p: p["until"] > F.col("position")), F.lit(0))
    filled = ordered.withColumn("place", F.when(F.col("home") < 0, place))
    return filled.select(
        "doc_id",
        "size",
        "text_crc32",
        F.coalesce(F.col("place.shard"), F.col("home")).alias("shard"),
        F.coalesce(F.col("position") + F.col("place.shift"), F.col("position") - begin).alias("slot"),
    )
