"""Find secrets in texts with a trigram index, in Spark expressions only.

Each rule's pattern gives a Boolean query over trigrams. The index lists, for
every trigram that some rule needs, the documents that hold it; intersecting
these lists leaves the candidates of a rule, and only those are searched with
its pattern. Rules without mandatory trigrams search every text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.text_statistics import let
from matchlake.llm.trigram_queries import trigram_query


@dataclass(frozen=True)
class Rule:
    """A match counts if its group has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: What stands between the lines of a key: white space, also written as \n, quotes, and marks of comments or replies.
_GAP = r"""(?:[\s"'`>#*,;|]|\\[nrt]?|\+\s)*+"""
#: A private key from its first line to its last. Without a last line it ends with its body: headers, long lines of
#: base64 and a shorter one, or what the text's end has left of it.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_GAP}[A-Za-z]+-[A-Za-z]+:\x20*[^\s\\]+)*+(?:{_GAP}[A-Za-z0-9+/]{{16,}}+={{0,2}})++"
    rf"(?:{_GAP}(?:[A-Za-z0-9+/]{{4}}){{0,3}}+(?:[A-Za-z0-9+/]{{2,3}}={{1,2}}|(?<=[A-Za-z0-9+/]{{4}}))(?![A-Za-z0-9+/=]))?"
    rf"(?:{_GAP}[A-Za-z0-9+/]++={{0,2}}$)?"
    rf"|{_GAP}[A-Za-z0-9+/]++={{0,2}}$)?")

RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*"""
                   r"""["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", _PRIVATE_KEY),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
SPANS = "array<struct<start:bigint,rank:int,kind:string,end:bigint>>"


def _spans(text: Column, rank: int, rule: Rule) -> Column:
    """Where the rule matches: the text between matches and the matches
    themselves take turns, so running lengths give the positions."""
    pattern = F.lit(rule.pattern)

    def placed(matches: Column) -> Column:
        def joined(between: Column) -> Column:
            sizes = F.transform(matches, lambda m, i: F.struct(
                F.length(F.get(between, i)).alias("gap"), F.length(m).alias("own"), i.alias("i")))
            start = F.struct(F.lit(0).cast("long").alias("at"), F.expr(f"cast(array() AS {SPANS})")
                             .alias("found"))

            def step(done: Column, size: Column) -> Column:
                begin = done["at"] + size["gap"]
                span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"),
                                F.lit(rule.kind).alias("kind"), (begin + size["own"]).alias("end"))
                return F.struct((begin + size["own"]).alias("at"),
                                F.concat(done["found"], F.array(span)).alias("found"))

            return F.aggregate(sizes, start, step, lambda done: done["found"])

        spans = let(F.split(text, rule.pattern), joined)
        if not rule.least:
            return spans
        return let(F.regexp_extract_all(text, pattern, F.lit(rule.group)), lambda groups: F.filter(
            spans, lambda _, i: F.length(F.get(groups, i)) >= rule.least))

    return let(F.regexp_extract_all(text, pattern, F.lit(0)),
               lambda m: F.when(F.size(m) > 0, placed(m)))


def _candidates(documents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(doc_id, rules): the rules whose trigram query a document meets."""
    queries = {rank: q for rank, r in enumerate(rules) if (q := trigram_query(r.pattern))}
    trigrams = sorted({t for query in queries.values() for own in query for t in own})
    # The index: one row for each needed trigram that a document holds.
    low = F.lower("text")
    postings = documents.select("doc_id", F.explode(let(low, lambda text: F.filter(
        F.array(*map(F.lit, trigrams)), lambda t: F.contains(text, t)))).alias("trigram"))
    held = postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))
    met = [F.when(any_of([F.size(F.array_intersect("held", F.array(*map(F.lit, sorted(own)))))
                           == len(own) for own in query]), F.lit(rank))
           for rank, query in queries.items()]
    return (held.select("doc_id", F.array_compact(F.array(*met)).alias("rules"))
            .where(F.size("rules") > 0))


def any_of(conditions: list[Column]) -> Column:
    out = conditions[0]
    for condition in conditions[1:]:
        out = out | condition
    return out


def with_secrets(documents: DataFrame, name: str = "secrets",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents`` with a column ``name``: the spans of all secrets in
    ``text``, ordered by start and then by rule. A span has start and end
    (code points, end exclusive), kind and rank (the rule's place).

    Null and empty texts have no spans. Rows with equal or missing doc_id are
    searched each on their own text. A column called ``name`` is replaced.
    """
    found = _candidates(documents, rules).select(F.col("doc_id").alias("_id"),
                                                 F.col("rules").alias("_rules"))
    # The row travels as one value, so its columns may have any name.
    joined = documents.select(F.struct("*").alias("_row")).join(
        found, F.col("_row.doc_id").eqNullSafe(F.col("_id")), "left")
    text = F.coalesce("_row.text", F.lit(""))
    each = []
    for rank, rule in enumerate(rules):
        spans = _spans(text, rank, rule)
        if trigram_query(rule.pattern):
            spans = F.when(F.array_contains("_rules", rank), spans)
        each.append(F.coalesce(spans, F.expr(f"cast(array() AS {SPANS})")))
    return joined.select("_row", F.sort_array(F.concat(*each)).alias("_spans")).select(
        *(F.col("_row")[c].alias(c) for c in documents.columns if c != name), F.col("_spans").alias(name))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(documents: DataFrame, mark: str = "[secret]",
           rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mark``;
    overlapping ones become one mark. A column n_chars follows the new text."""
    text, spans = F.col("text"), "_".join(["secrets", *documents.columns])  # a name not in use

    def step(done: Column, span: Column) -> Column:
        piece = F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(span["start"] < done["at"], done["out"])
            .otherwise(F.concat(done["out"], piece, F.lit(mark))).alias("out"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    clean = F.aggregate(spans, start, step, lambda done: F.concat(
        done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))
    out = with_secrets(documents, spans, rules).withColumn(
        "text", F.when(F.size(spans) > 0, clean).otherwise(text)).drop(spans)
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.when(text.isNull(), F.col("n_chars"))
                             .otherwise(F.length("text").cast(kind)))
    return out.select(documents.columns)
