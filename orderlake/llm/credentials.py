"""Secrets in texts: sure forms, and weak ones that count only where the parts of a login stand together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.frames import row_key, saved, unused

#: What is looked for: kind, the part of a login it is, whether it is reported by itself, pattern, and the condition
#: on a match. Kinds at the same start are listed in this order.
KINDS = [
    (
        "assign",
        "secret",
        True,
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda found, pattern: F.char_length(F.regexp_extract(found, pattern, 2)) >= 6,
    ),
    ("access", "identifier", True, r"AKIA[A-Z0-9]+", lambda found, _: F.char_length(found) >= 20),
    ("hex", "secret", True, r"[0-9a-f]{24,}", lambda found, _: F.lit(True)),
    (
        "identifier",
        "identifier",
        False,
        r"""(?i)\b(?:user(?:_?name)?|login|account|client_?id|key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,31}(?![A-Za-z0-9@._-])""",
        lambda found, _: F.lit(True),
    ),
    (
        "key",
        "secret",
        False,
        r"[A-Za-z0-9+/_=-]{32,}",
        lambda found, _: found.rlike("[0-9]") & found.rlike("[a-z]") & found.rlike("[A-Z]"),
    ),
    (
        "endpoint",
        "endpoint",
        False,
        r"""\b(?:https?|ftp|jdbc|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+""",
        lambda found, _: F.lit(True),
    ),
]
_ORDER = {kind: i for i, (kind, *_) in enumerate(KINDS)}


def find_credentials(texts: DataFrame, scope: int = 300) -> DataFrame:
    """All spans of secrets in ``texts`` (``row``, a key for each distinct text, and ``text``).

    Sure forms are an assignment to a secret's name, an access identifier and a long hexadecimal string. Weak forms
    are an account's name, a long mixed key and a service's address. A weak key is reported if an identifier or an
    address starts within ``scope`` characters of it, and a weak name if a secret does; addresses only
    count as evidence. A weak key or name that overlaps a sure form isn't reported, but names and addresses
    stay evidence for others there, such as an address with a token in it. Texts are cut into stretches as long as the scope, and a stretch's first and last part of
    each sort decide for its neighbours, so no pairs are listed, however many parts a text has.

    Returns row, kind, ``kind_order``, ``start`` and ``end`` (code points, end exclusive). NULL and empty texts
    have no spans. Rows that repeat a key give its spans once.
    """
    looks = [
        F.when(
            F.col("text").rlike(pattern),
            F.struct(F.lit(kind).alias("kind"), F.arrays_zip(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("found"), F.split("text", pattern).alias("gap")).alias("pieces")),
        )
        for kind, _, _, pattern, _ in KINDS
    ]
    pieces = (
        texts.select("row", F.explode(F.array(*looks)).alias("look"))
        .where(F.col("look").isNotNull())
        .select("row", "look.kind", F.posexplode("look.pieces").alias("place", "piece"))
        .where(F.col("piece.found").isNotNull())
    )
    holds = F.lit(False)
    for kind, _, _, pattern, condition in KINDS:
        holds = F.when(F.col("kind") == kind, condition(F.col("piece.found"), pattern)).otherwise(holds)
    measured = pieces.select(
        "row", "kind", "place", F.char_length("piece.gap").alias("gap"), F.char_length("piece.found").alias("length"), holds.alias("holds")
    ).dropDuplicates(["row", "kind", "place"])
    so_far = Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = F.create_map(*[F.lit(x) for kind, part, *_ in KINDS for x in (kind, part)])
    sure = F.col("kind").isin([kind for kind, _, alone, *_ in KINDS if alone])
    spans = (
        measured.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far))
        .where("holds")
        .select("row", "kind", (F.col("end") - F.col("length")).alias("start"), "end", parts[F.col("kind")].alias("part"), sure.alias("sure"))
    )
    before = Window.partitionBy("row").orderBy("start", F.desc("sure")).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("row").orderBy("start", F.desc("sure")).rowsBetween(1, Window.unboundedFollowing)
    parted = (
        spans.withColumn("sure_end", F.max(F.when(F.col("sure"), F.col("end"))).over(before))
        .withColumn("sure_start", F.min(F.when(F.col("sure"), F.col("start"))).over(after))
        .withColumn("inside", F.coalesce(F.max(F.when(F.col("part") == "endpoint", F.col("end"))).over(before) > F.col("start"), F.lit(False)))
        .withColumn("apart", F.expr("coalesce(sure_end <= start, true) AND coalesce(sure_start >= end, true)"))
        .where("sure OR apart OR part <> 'secret'")
        .select("row", "kind", "start", "end", "part", "sure", "apart", "inside", F.expr(f"start div {scope}").alias("stretch"))
    )
    parted = saved(parted, "credential-parts")
    near = parted.groupBy("row", "stretch", F.col("part").alias("other")).agg(F.min("start").alias("first"), F.max("start").alias("last"))
    # a long path looks like a key, and the address around it proves nothing
    wanted = F.when((F.col("part") == "secret") & F.col("inside"), F.array(F.lit("identifier"))).when(F.col("part") == "secret", F.array(F.lit("identifier"), F.lit("endpoint"))).otherwise(F.array(F.lit("secret")))
    weak = (
        parted.where(~F.col("sure") & F.col("apart") & (F.col("part") != "endpoint"))
        .withColumn("other", F.explode(wanted))
        .withColumn("stretch", F.explode(F.array(F.col("stretch") - 1, F.col("stretch"), F.col("stretch") + 1)))
    )
    linked = (
        weak.join(near, ["row", "stretch", "other"])
        .where((F.col("last") >= F.col("start") - scope) & (F.col("first") <= F.col("start") + scope))
        .select("row", "kind", "start", "end")
        .distinct()
    )
    order = F.create_map(*[F.lit(x) for pair in _ORDER.items() for x in pair])
    return parted.where("sure").select("row", "kind", "start", "end").union(linked).withColumn("kind_order", order[F.col("kind")])


def list_credentials(docs: DataFrame, key: str = "doc_id", text: str = "text", scope: int = 300) -> DataFrame:
    """Add ``credentials``, an array of (start, kind_order, kind, end) in that order; empty where a text has none.

    A column of that name is replaced. Repeated rows and keys keep their rows.
    """
    docs = docs.select([c for c in docs.columns if c.lower() != "credentials"])
    (row,) = unused(docs, "row")
    keyed = docs.withColumn(row, row_key(key, text))
    spans = find_credentials(keyed.select(F.col(row).alias("row"), F.col(text).alias("text")), scope)
    lists = spans.groupBy(F.col("row").alias(row)).agg(F.sort_array(F.collect_list(F.struct("start", "kind_order", "kind", "end"))).alias("credentials"))
    none = F.array().cast("array<struct<start:bigint,kind_order:int,kind:string,end:bigint>>")
    return keyed.join(lists, row, "left").select(*docs.columns, F.coalesce("credentials", none).alias("credentials"))


def mask_credentials(docs: DataFrame, key: str = "doc_id", text: str = "text", scope: int = 300) -> DataFrame:
    """``docs`` with each credential in ``text`` replaced by its kind in brackets, such as ``[access]``.

    Of spans that overlap, the first gives the name and all are covered. Other texts, NULL included, stay as they are.
    """
    listed = list_credentials(docs, key, text, scope)
    columns = [c for c in listed.columns if c.lower() != "credentials"]
    (cuts,) = unused(listed, "cuts")
    # each span with the end of what the earlier ones cover
    covered = F.transform(
        "credentials",
        lambda s, i: F.struct(
            s["start"].alias("start"),
            s["kind"].alias("kind"),
            F.when(i == 0, F.lit(0)).otherwise(F.array_max(F.transform(F.slice("credentials", 1, F.greatest(i, F.lit(1))), lambda x: x["end"]))).alias("from"),
        ),
    )
    pieces = F.transform(
        F.filter(cuts, lambda s: s["start"] >= s["from"]),
        lambda s: F.concat(F.substring(F.col(text), (s["from"] + 1).cast("int"), (s["start"] - s["from"]).cast("int")), F.lit("["), s["kind"], F.lit("]")),
    )
    end = F.array_max(F.transform("credentials", lambda s: s["end"]))
    masked = F.concat(F.array_join(pieces, ""), F.substring(F.col(text), (end + 1).cast("int"), F.char_length(text)))
    new = F.when(F.size("credentials") > 0, masked).otherwise(F.col(text))
    return listed.withColumn(cuts, covered).select(*[new.alias(c) if c == text else F.col(c) for c in columns])
