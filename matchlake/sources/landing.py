"""Landed match files: version choice, parsing and the quarantine rules.

A *landing* is one arrival of a file (name, modification time, size, text).
The same name can land several times; the version that counts is the latest
by modification time, ties broken by the greatest text in binary order.

Version choice looks at names and times first and reads the texts once,
without moving them. Everything after it (parsing, classification, flattening)
is row-local.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.functions.columns import ascii_number
from matchlake.schemas import MATCH_DOCUMENT
from matchlake.session import checkpointed, held_by_all
from matchlake.sources.tables import spread

REASONS = ("bad_name", "bad_json", "no_deliveries", "bad_delivery")

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}
_PARSE_SCHEMA = T.StructType(MATCH_DOCUMENT.fields + [T.StructField("_corrupt", T.StringType())])


def is_match_file(name) -> Column:
    """Only names ending in '.json' are match files."""
    return F.col(name).endswith(".json") if isinstance(name, str) else name.endswith(".json")


def file_stem(name: str = "file_name") -> Column:
    """The text before a trailing '.json'."""
    c = F.col(name)
    return F.when(c.endswith(".json"), F.expr(f"substring({name}, 1, length({name}) - 5)"))


def file_id(name: str = "file_name") -> Column:
    """The integer a match file's stem spells, NULL when it is not all digits."""
    return ascii_number(file_stem(name), dtype="bigint")


def chosen_versions(landings: DataFrame, *within: str) -> DataFrame:
    """One row per file name: the version that counts (file_name, modified_at,
    size_bytes, content). With columns ``within``, one for each of their values.

    Which landings count is found from names and times alone; that table
    holds only the names that landed more than once and is stored. The texts
    are then read once, and each row is kept or dropped where it is. Texts are
    compared only where several landings of a name share the latest time.
    """
    keys = ["file_name", *within]
    columns = [*keys, "modified_at", "size_bytes", "content"]
    repeated = checkpointed(
        landings.groupBy(*keys, "modified_at").agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*keys).agg(F.max(F.struct("modified_at", "n")).alias("top"),
                            F.sum("n").alias("landings"))
        .where("landings > 1")
        .select(*keys, F.col("top.modified_at").alias("latest"), (F.col("top.n") > 1).alias("tied")))
    newest = (landings.join(held_by_all(repeated), keys, "left")
              .where(F.col("tied").isNull()
                     | ~F.col("tied") & F.col("modified_at").eqNullSafe(F.col("latest")))
              .select(*columns))
    ties = repeated.where("tied").select(*keys, F.col("latest").alias("modified_at"))
    if ties.isEmpty():
        return spread(newest, "file_name", source=landings)
    among = (landings.join(held_by_all(ties), [*keys, "modified_at"], "left_semi")
             .groupBy(*keys, "modified_at")
             .agg(F.max(F.struct("content", "size_bytes")).alias("v"))
             .select(*keys, "modified_at", "v.size_bytes", "v.content"))
    return spread(newest.unionByName(checkpointed(among)), "file_name", source=landings)


def first_versions(landings: DataFrame) -> DataFrame:
    """One row per file name: its first landing (earliest modification time,
    ties by the smallest text), and how many later landings were dropped."""
    return (landings
            .groupBy("file_name")
            .agg(F.min(F.struct("modified_at", "content", "size_bytes")).alias("v"),
                 F.count(F.lit(1)).alias("landings"))
            .select("file_name", "v.modified_at", "v.size_bytes", "v.content",
                    (F.col("landings") - 1).alias("repeats")))


def _positioned_deliveries(doc: Column) -> Column:
    """All deliveries of a document in innings, over and delivery order, each
    with its 1-based innings, over-in-innings and ball-in-over positions."""
    innings = F.coalesce(doc["innings"], F.array())

    def per_innings(inn, i):
        overs = F.coalesce(inn["overs"], F.array())

        def per_over(ov, o):
            return F.transform(
                F.coalesce(ov["deliveries"], F.array()),
                lambda d, k: F.struct(
                    (i + 1).alias("innings_no"),
                    inn["team"].alias("team"),
                    (o + 1).alias("over_no"),
                    (k + 1).alias("ball_no"),
                    d.alias("d"),
                ))

        return F.flatten(F.transform(overs, per_over))

    return F.flatten(F.transform(innings, per_innings))


def parse_and_classify(versions: DataFrame) -> DataFrame:
    """Parse each chosen version with the explicit document schema and
    classify it.

    Adds: file_id, doc (the parsed document), flat (positioned deliveries),
    n_deliveries, and reason (NULL for a usable file, else the first of
    'bad_name', 'bad_json', 'no_deliveries', 'bad_delivery' that applies).
    Names not ending in '.json' and zero-byte files are dropped: they are
    neither usable nor rejected.
    """
    # The parsed document and its positioned deliveries are produced as the
    # output of one-row generators. A later filter on them (usable or not)
    # then stays above the generator, instead of being pushed down with the
    # parse and the flattening inlined into it, which would run both again
    # for every condition that mentions them.
    parsed = (versions
              .where(is_match_file("file_name") & (F.col("content") != ""))
              .withColumn("file_id", file_id("file_name"))
              .select("*", F.inline(F.array(F.struct(
                  F.from_json("content", _PARSE_SCHEMA, _PARSE_OPTIONS).alias("doc"))))))
    # Texts that the schema-driven parse complained about may still be objects.
    # Parsers stop after the first value, so what follows it shows only when
    # the text is read as the one element of an array.
    is_object = (F.when(F.col("doc._corrupt").isNull() & F.col("doc").isNotNull(), F.lit(True))
                 .otherwise(F.json_object_keys("content").isNotNull())
                 & (F.coalesce(F.json_array_length(F.concat(F.lit("["), F.col("content"), F.lit("]"))),
                               F.lit(0)) == 1))
    flat = _positioned_deliveries(F.col("doc"))
    bad_innings = F.exists(F.coalesce(F.col("doc.innings"), F.array()),
                           lambda inn: inn.isNull() | inn["team"].isNull())
    bad_delivery = F.exists(F.col("flat"), lambda x: (
        x["d"].isNull() | x["d"]["batter"].isNull() | x["d"]["bowler"].isNull()
        | x["d"]["non_striker"].isNull() | x["d"]["runs"]["batter"].isNull()
        | x["d"]["runs"]["total"].isNull()))
    return (parsed
            .select("*", F.inline(F.array(F.struct(flat.alias("flat")))))
            .withColumn("n_deliveries", F.size("flat"))
            .withColumn("reason",
                        F.when(F.col("file_id").isNull(), F.lit("bad_name"))
                        .when(~is_object, F.lit("bad_json"))
                        .when(F.col("n_deliveries") == 0, F.lit("no_deliveries"))
                        .when(bad_innings | bad_delivery, F.lit("bad_delivery"))))


def usable_documents(landings: DataFrame) -> DataFrame:
    """Usable match files, latest version per name, parsed.

    Columns: file_name, file_id, modified_at, doc, flat, n_deliveries.
    """
    return (parse_and_classify(chosen_versions(landings))
            .where(F.col("reason").isNull())
            .select("file_name", "file_id", "modified_at", "doc", "flat", "n_deliveries"))


def rejected_files(landings: DataFrame) -> DataFrame:
    """Quarantine list: one row per rejected file name with its reason."""
    return (parse_and_classify(chosen_versions(landings))
            .where(F.col("reason").isNotNull())
            .select("file_name", "modified_at", "reason"))


def file_versions(landings: DataFrame) -> DataFrame:
    """Repeated landings per file name: landings, distinct versions (texts
    told apart by their SHA-256 digest), and the version that counts.

    Both levels (per version, then per name) are ordinary aggregates, so each
    combines map-side before its shuffle: a name landed very many times
    (even a third of all rows) reaches the shuffle as one row per version and
    input split, never as all of its landings in one task.
    """
    per_version = (landings
                   .groupBy("file_name", F.sha2("content", 256).alias("digest"))
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.max(F.struct("modified_at", "content", "size_bytes")).alias("v"),
                        F.min("modified_at").alias("first_at")))
    return (per_version
            .groupBy("file_name")
            .agg(F.sum("n").alias("landings"),
                 F.count(F.lit(1)).alias("versions"),
                 F.max("v").alias("v"),
                 F.min("first_at").alias("first_modified_at"))
            .select("file_name", "landings", "versions",
                    F.col("v.modified_at").alias("chosen_modified_at"),
                    F.col("v.size_bytes").alias("chosen_size"),
                    "first_modified_at"))
