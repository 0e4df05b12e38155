"""Region-label normalization through an ordered alias map.

The sales system types region labels by hand, so the load maps each label
onto a canonical region name:

1. null or empty text has no region;
2. otherwise the label is stripped of outer white space and lower-cased;
3. an alias key equal to it gives that key's region;
4. else the first key, in priority order, that contains it or is contained
   in it gives its region;
5. else the label is title-cased and kept (it will not load).

The alias map is small: a fixed list of common spellings followed by the
names of the region sheet. Its entries are therefore compiled into a single
JVM expression that every sale line evaluates in place, with no join and no
shuffle of the sales table. The map's size is checked before compiling.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.functions.text import strip_unicode, title_case

# Common spellings of region names, in priority order (alias key, region).
REGION_ALIASES = (
    ("europe central", "Europe Central"),
    ("east", "Europe East"),
    ("west", "Europe West"),
    ("north", "North America"),
    ("south", "South America"),
    ("asia", "Asia Pacific"),
    ("emea", "Europe Middle East Africa"),
    ("europe", "Europe Central"),
    ("america", "North America"),
    ("apj", "Asia Pacific"),
    ("north america", "North America"),
    ("south america", "South America"),
    ("europe west", "Europe West"),
    ("europe east", "Europe East"),
    ("asia pacific", "Asia Pacific"),
    ("europe middle east africa", "Europe Middle East Africa"),
)

# Up to this many entries an alias map is compiled into one CASE expression per
# label; a larger map is matched with joins instead (see resolve_by_join).
MAX_ALIAS_ENTRIES = 512


@dataclass(frozen=True)
class AliasMap:
    """Ordered alias keys with their canonical regions, and the region names."""

    entries: tuple[tuple[str, str], ...]
    region_names: tuple[str, ...]
    partial: bool = True  # whether a label may match by containment

    @classmethod
    def from_region_sheet(cls, regions: DataFrame, partial: bool = True) -> "AliasMap":
        """Start from the fixed aliases; each region name of the sheet, stripped
        and lower-cased, then sets its key's region to the name, keeping the
        key's place, or is appended in sheet row order.
        """
        names = (
            regions.select(strip_unicode(F.col("region_name")).alias("name"), "row_no")
            .where(F.col("name").isNotNull() & (F.col("name") != ""))
            .groupBy("name")
            .agg(F.min("row_no").alias("first_row"))
        )
        rows = names.orderBy("first_row", "name").limit(MAX_ALIAS_ENTRIES + 1).collect()
        if len(rows) + len(REGION_ALIASES) > MAX_ALIAS_ENTRIES:
            raise AliasMapTooLarge(f"over {MAX_ALIAS_ENTRIES} alias entries")
        return cls.build([r["name"] for r in rows], partial)

    @classmethod
    def build(cls, region_names: list[str], partial: bool = True) -> "AliasMap":
        mapping: dict[str, str] = {}
        for key, value in REGION_ALIASES:
            mapping[key.lower()] = value
        for name in region_names:
            mapping[name.lower()] = name
        return cls(tuple(mapping.items()), tuple(dict.fromkeys(region_names)), partial)

    def _lookups(self, s: Column) -> tuple[Column, Column]:
        """The regions of the normalized label ``s`` by exact key and by containment, null where there is none.

        Both look through constants instead of spelling out a comparison per key.
        The code generated for a sale line so stays below the 8,000 bytes beyond
        which the JVM only interprets a method, however many region names there are.
        """
        exact = F.create_map(*[F.lit(text) for pair in self.entries for text in pair])[s]
        if not self.partial:
            return exact, F.lit(None).cast("string")
        keys = F.array(*[F.struct(F.lit(k).alias("key"), F.lit(v).alias("region")) for k, v in self.entries])
        return exact, F.get(F.filter(keys, lambda e: e["key"].contains(s) | s.contains(e["key"])), F.lit(0))["region"]

    def resolve_into(self, df: DataFrame, label: str, resolved: str = "_region",
                     kind: str | None = None, title_fallback: bool = True) -> DataFrame:
        """Add the resolved region (and optionally how it matched) for column ``label``.

        The stripped, lower-cased label is computed once as its own column. The
        containment lookup takes the first match in alias order, and the load
        runs it only when no key equals the label.

        With ``title_fallback=False`` an unmatched label resolves to null
        instead of its title-cased text. A title-cased fallback never equals a
        region name (its lower-cased form would have matched exactly), so the
        load, which only asks whether a label names a region, skips the
        character-by-character title-casing on every sale line.
        """
        raw = F.col(label)
        s = F.col("_label_norm")
        exact, partial = self._lookups(s)
        missing = raw.isNull() | (raw == F.lit(""))
        # most labels are an alias key as they are; only the others can need stripping
        small = F.lower(raw)
        normed = df.select("*", F.when(small.isin(*[k for k, _ in self.entries]), small)
                           .otherwise(F.lower(strip_unicode(raw))).alias("_label_norm"))
        if kind is None and not title_fallback:
            out = normed.select("*", F.when(~missing, F.coalesce(exact, partial)).alias(resolved))
            return out.drop("_label_norm")
        matched = normed.select("*", exact.alias("_label_exact"), partial.alias("_label_partial"))
        e, p = F.col("_label_exact"), F.col("_label_partial")
        cols = [
            F.when(missing, F.lit(None).cast("string")).when(e.isNotNull(), e).when(p.isNotNull(), p)
            .otherwise(title_case(s) if title_fallback else F.lit(None).cast("string")).alias(resolved)
        ]
        if kind is not None:
            cols.append(
                F.when(missing, F.lit(None).cast("string")).when(e.isNotNull(), F.lit("exact"))
                .when(p.isNotNull(), F.lit("partial")).otherwise(F.lit("none")).alias(kind)
            )
        return matched.select("*", *cols).drop("_label_norm", "_label_exact", "_label_partial")

    def is_region(self, resolved: Column) -> Column:
        """True when a resolved label is one of the region names (null is False)."""
        return F.coalesce(resolved.isin(*self.region_names), F.lit(False))

    def annotate(self, df: DataFrame, label: str, resolved: str, loads: str | None = None,
                 kind: str | None = None, title_fallback: bool = True) -> DataFrame:
        """Add the resolution of ``label`` and, optionally, whether it names a region."""
        out = self.resolve_into(df, label, resolved, kind, title_fallback)
        return out.withColumn(loads, self.is_region(F.col(resolved))) if loads else out

    def names_table(self, spark: SparkSession) -> DataFrame:
        """The region names as a one-column table ``name``."""
        return F.broadcast(spark.createDataFrame([(n,) for n in self.region_names], "name string"))


class JoinedAliases:
    """An alias map too large to compile, matched with joins on distinct labels.

    Same interface as :class:`AliasMap`: each call reduces its input to
    distinct labels (a partial aggregate), resolves those with
    :func:`resolve_by_join`, and joins the answers back on the label, which
    adaptive execution broadcasts when the label list is small.
    """

    def __init__(self, regions: DataFrame, partial: bool = True):
        self.partial = partial
        self.table = alias_table(regions)
        self.names = (regions.select(strip_unicode(F.col("region_name")).alias("name"))
                      .where(F.col("name").isNotNull() & (F.col("name") != "")).distinct())

    def annotate(self, df: DataFrame, label: str, resolved: str, loads: str | None = None,
                 kind: str | None = None, title_fallback: bool = True) -> DataFrame:
        labels = df.select(F.col(label).alias("_label")).distinct()
        answers = resolve_by_join(labels, "_label", self.table, self.partial)
        answers = answers.join(self.names.select(F.col("name").alias("resolved"), F.lit(True).alias("_named")),
                               "resolved", "left")
        cols = [F.col("_label"),
                (F.col("resolved") if title_fallback
                 else F.when(F.col("match_kind").isin("exact", "partial"), F.col("resolved"))).alias(resolved)]
        if kind:
            cols.append(F.col("match_kind").alias(kind))
        if loads:
            cols.append(F.coalesce(F.col("_named"), F.lit(False)).alias(loads))
        answers = answers.select(*cols)
        return df.join(answers, df[label].eqNullSafe(answers["_label"]), "left").drop("_label")

    def names_table(self, spark: SparkSession) -> DataFrame:
        return self.names


def region_resolver(regions: DataFrame, partial: bool = True) -> "AliasMap | JoinedAliases":
    """The compiled alias map when it is small enough, else the join-based one.

    Without ``partial``, only labels equal to an alias key name a region.
    """
    try:
        return AliasMap.from_region_sheet(regions, partial)
    except AliasMapTooLarge:
        return JoinedAliases(regions, partial)


def normalize_region_labels(sales: DataFrame, aliases: "AliasMap | JoinedAliases") -> DataFrame:
    """One row per distinct raw region label of the sales lines (null included):
    its resolution, how it matched, whether it loads, and how many lines carry it.

    The lines are first reduced to distinct labels (a partial aggregate before
    the shuffle), so the matching runs once per label, not per line.
    """
    labels = sales.groupBy(F.col("region").alias("raw_label")).agg(F.count(F.lit(1)).alias("line_count"))
    resolved = aliases.annotate(labels, "raw_label", "resolved", loads="loads", kind="match_kind")
    return resolved.select("raw_label", "resolved", "match_kind", "loads", "line_count")


class AliasMapTooLarge(Exception):
    """Raised by :meth:`AliasMap.from_region_sheet` for a map too large to compile;
    :func:`region_resolver` then matches with :class:`JoinedAliases`."""


def alias_table(regions: DataFrame) -> DataFrame:
    """The alias map as a table ``(key, value, priority)``, built on the cluster.

    Same rules as :meth:`AliasMap.build`: the fixed aliases first, then each
    stripped region name under its lower-cased key, overriding a fixed alias's
    value in place or appended in sheet row order (the last spelling of a
    lower-cased key wins its value, the first its place).
    """
    spark = regions.sparkSession
    fixed: dict[str, tuple[str, int]] = {}
    for i, (key, value) in enumerate(REGION_ALIASES):
        fixed[key] = (value, fixed[key][1] if key in fixed else i)
    base = spark.createDataFrame([(k, v, p) for k, (v, p) in fixed.items()], "key string, value string, priority long")
    names = (
        regions.select(strip_unicode(F.col("region_name")).alias("name"), "row_no")
        .where(F.col("name").isNotNull() & (F.col("name") != ""))
        .groupBy("name").agg(F.min("row_no").alias("first_row"))
        .groupBy(F.lower("name").alias("key"))
        .agg(F.max_by("name", "first_row").alias("name"), F.min("first_row").alias("first_row"))
    )
    return base.join(names, "key", "full").select(
        "key",
        F.coalesce(F.col("name"), F.col("value")).alias("value"),
        F.coalesce(F.col("priority"), F.lit(1 << 40) + F.col("first_row")).alias("priority"),
    )


def resolve_by_join(labels: DataFrame, label: str, aliases: DataFrame, partial_matches: bool = True) -> DataFrame:
    """Resolve distinct labels against an alias table of any size, using equi-joins only.

    Adds ``resolved`` and ``match_kind`` to ``labels`` (one row per distinct
    label). A key contains the label exactly when the label is one of the
    key's substrings, and the label contains a key exactly when one of the
    label's substrings of that key's length equals it; both are equi-joins on
    generated substrings. Keys are short, and a label only yields substrings
    of the lengths that keys have, so the work grows linearly with the label.
    """
    norm = labels.select(label, F.lower(strip_unicode(F.col(label))).alias("_s"))
    keyed = aliases.select("key", "value", "priority")
    exact = norm.join(keyed, norm["_s"] == keyed["key"]).groupBy(label).agg(
        F.min_by("value", "priority").alias("_exact"))
    key_subs = keyed.select(
        "value", "priority",
        F.explode(F.expr("flatten(transform(sequence(0, length(key)), i -> "
                         "transform(sequence(i, length(key)), j -> substring(key, i + 1, j - i))))")).alias("_sub"))
    in_key = norm.join(key_subs, norm["_s"] == key_subs["_sub"]).select(label, "value", "priority")
    lengths = sorted(r["n"] for r in keyed.select(F.length("key").alias("n")).distinct().collect())
    length_array = "array(" + ", ".join(str(n) for n in lengths) + ")"
    label_subs = norm.select(label, F.explode(F.expr(
        f"flatten(transform(filter({length_array}, n -> n <= length(_s)), "
        "n -> transform(sequence(1, length(_s) - n + 1), i -> substring(_s, i, n))))")).alias("_sub"))
    in_label = label_subs.join(keyed, label_subs["_sub"] == keyed["key"]).select(label, "value", "priority")
    partial = in_key.unionByName(in_label).where(F.lit(partial_matches)).groupBy(label).agg(F.min_by("value", "priority").alias("_partial"))
    joined = norm.join(exact, label, "left").join(partial, label, "left")
    raw = F.col(label)
    missing = raw.isNull() | (raw == F.lit(""))
    e, p = F.col("_exact"), F.col("_partial")
    return joined.select(
        label,
        F.when(missing, F.lit(None).cast("string")).when(e.isNotNull(), e).when(p.isNotNull(), p)
        .otherwise(title_case(F.col("_s"))).alias("resolved"),
        F.when(missing, F.lit(None).cast("string")).when(e.isNotNull(), F.lit("exact"))
        .when(p.isNotNull(), F.lit("partial")).otherwise(F.lit("none")).alias("match_kind"),
    )
