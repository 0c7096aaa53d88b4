"""Chats of any layout as training text with a loss mask."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Type names in a record's schema; only the fields' paths make its layout.
_SCALARS = r"\b(VOID|STRING|BOOLEAN|BIGINT|DOUBLE|FLOAT|DATE|BINARY|DECIMAL\(\d+,\s?\d+\))"
TURNS = "array<struct<role:string,text:string>>"
#: Bytes from which a record is read by typed columns, since Spark's parser of free JSON takes no string of more
#: characters, and no record of more than ``LARGEST`` bytes.
LARGE, LARGEST = 20_000_000, 128 << 20


@dataclass(frozen=True)
class Layout:
    """How records with certain fields hold their turns.

    ``example`` is a record with the same fields. Turns are either listed at ``turns`` with the fields ``role`` and
    ``text``, or single fields: ``fields`` maps a path to its role. ``roles`` translates role names.
    """

    example: str
    turns: str | None = None
    role: str = "role"
    text: str = "content"
    fields: dict[str, str] = field(default_factory=dict)
    roles: dict[str, str] = field(default_factory=dict)

    def read(self, record: Column) -> Column:
        if self.turns:
            listed = F.try_variant_get(record, self.turns, f"array<struct<`{self.role}`:string,`{self.text}`:string>>")
            return F.transform(listed, lambda t: F.struct(self._role(t[self.role]).alias("role"), F.coalesce(t[self.text], F.lit("")).alias("text")))
        made = [F.struct(F.lit(role).alias("role"), F.coalesce(F.try_variant_get(record, path, "string"), F.lit("")).alias("text")) for path, role in self.fields.items()]
        return F.array(*made)

    def read_large(self, record: Column) -> Column:
        """The turns of a JSON text with strings of any length."""
        kind = f"array<struct<`{self.role}`:string,`{self.text}`:string>>" if self.turns else "string"

        def typed(path: str) -> Column:
            names = path.removeprefix("$.").split(".")
            schema = kind
            for name in reversed(names):
                schema = f"struct<`{name}`:{schema}>"
            value = F.from_json(record, schema, {"maxStringLen": str(2**31 - 1)})
            for name in names:
                value = value[name]
            return value

        if self.turns:
            return F.transform(typed(self.turns), lambda t: F.struct(self._role(t[self.role]).alias("role"), F.coalesce(t[self.text], F.lit("")).alias("text")))
        return F.array(*[F.struct(F.lit(role).alias("role"), F.coalesce(typed(path), F.lit("")).alias("text")) for path, role in self.fields.items()])

    def _role(self, name: Column) -> Column:
        known = name
        for alias, role in self.roles.items():
            known = F.when(name == alias, role).otherwise(known)
        return F.coalesce(known, F.lit(""))


#: Common layouts of published chat data.
LAYOUTS = [
    Layout('{"messages": [{"role": "", "content": ""}]}', "$.messages"),
    Layout('{"conversations": [{"from": "", "value": ""}]}', "$.conversations", "from", "value", roles={"human": "user", "gpt": "assistant"}),
    Layout('{"prompt": "", "response": ""}', fields={"$.prompt": "user", "$.response": "assistant"}),
    Layout('{"system": "", "instruction": "", "output": ""}', fields={"$.system": "system", "$.instruction": "user", "$.output": "assistant"}),
]


def fingerprint(record: Column) -> Column:
    """A hash of a parsed record's nested field paths, whatever the values' order, types and NULLs."""
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), _SCALARS, "-"))


def _outline(record: Column) -> Column:
    """A JSON text with the same field paths, where escapes are replaced and strings end after 100 characters."""
    for escaped in ("\\\\", '\\"', "\\"):
        record = F.replace(record, F.lit(escaped), F.lit("_"))
    return F.regexp_replace(record, r'("[^"]{0,100}+)[^"]*+"', '$1"')


def canonical_turns(records: DataFrame, record: str = "record", layouts: list[Layout] = LAYOUTS) -> DataFrame:
    """Add ``turns``, an array of (role, text), read from the JSON text ``record`` by the layout with its fingerprint.

    Fields of a record that its layout doesn't name are part of the fingerprint, so new layouts are noticed: ``turns`` is
    NULL where no layout fits, as it is for NULL, empty and malformed records. A NULL role or text is empty. A column
    named ``turns`` is replaced. Large records get their fingerprint from an outline without the long texts; one whose
    outline is still too large to parse raises an error.
    """
    session = records.sparkSession
    examples = session.createDataFrame([(i, x.example) for i, x in enumerate(layouts)], "i int, example string")
    prints = {r["i"]: r["print"] for r in examples.select("i", fingerprint(F.parse_json("example")).alias("print")).collect()}
    large = F.octet_length(record) > LARGE
    outline = _outline(F.col(record))
    too_large = F.raise_error(F.lit("a chat record has too many turns to be parsed")).cast("string")
    parsed = F.try_parse_json(F.when(large, F.when(F.octet_length(outline) > LARGEST, too_large).otherwise(outline)).otherwise(F.col(record)))
    turns = F.lit(None).cast(TURNS)
    for i, layout in enumerate(layouts):
        turns = F.when(fingerprint(parsed) == prints[i], F.when(large, layout.read_large(F.col(record))).otherwise(layout.read(parsed))).otherwise(turns)
    return records.select(*[c for c in records.columns if c.lower() != "turns"], turns.alias("turns"))


#: The template writes a turn as "<|role|>text<|end|>".
CONTROL = r"(?s)([<\[\|])(?=\||>|/?s>|<|/?SYS>|/?INST\])"


def escape(text: Column) -> Column:
    """Break up control strings of common templates, this one's included, by a backslash after their first character."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, "$1\\\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(chats: DataFrame, turns: str = "turns", learn: str = "assistant") -> DataFrame:
    """Add ``formatted``, the turns as one training text, and ``loss_mask``, its spans (start, end) to learn from.

    These are the texts of the role ``learn``, without the marks around them. Control strings inside texts and roles are
    escaped, and ``parse_chats`` gives back the exact turns. NULL turns count as none, which gives an empty text.
    Columns of those names are replaced.
    """
    some = F.coalesce(F.col(turns), F.array().cast(TURNS))
    written = F.transform(
        some,
        lambda t: F.struct(
            F.concat(F.lit("<|"), escape(F.coalesce(t["role"], F.lit(""))), F.lit("|>")).alias("head"),
            escape(F.coalesce(t["text"], F.lit(""))).alias("body"),
            F.coalesce(t["role"] == learn, F.lit(False)).alias("learn"),
        ),
    )
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,end:bigint>>").alias("mask"))

    def add(so_far: Column, t: Column) -> Column:
        begin = so_far["at"] + F.char_length(t["head"])
        end = begin + F.char_length(t["body"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct((end + 7).alias("at"), F.when(t["learn"], F.concat(so_far["mask"], span)).otherwise(so_far["mask"]).alias("mask"))

    columns = [c for c in chats.columns if c.lower() not in ("formatted", "loss_mask")]
    return chats.withColumn("loss_mask", written).select(
        *columns,
        F.array_join(F.transform("loss_mask", lambda t: F.concat(t["head"], t["body"], F.lit("<|end|>"))), "").alias("formatted"),
        F.aggregate("loss_mask", start, add, lambda x: x["mask"]).alias("loss_mask"),
    )


def parse_chats(formatted: Column) -> Column:
    """The turns (role, text) that a formatted text was made from."""
    parts = F.filter(F.split(formatted, r"<\|end\|>"), lambda p: p != "")
    return F.transform(
        parts,
        lambda p: F.struct(
            unescape(F.regexp_extract(p, r"(?s)^<\|(.*?)\|>(.*)$", 1)).alias("role"), unescape(F.regexp_extract(p, r"(?s)^<\|(.*?)\|>(.*)$", 2)).alias("text")
        ),
    )


def masked_text(formatted: Column, mask: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(mask, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")


def chat_digests(records: DataFrame) -> DataFrame:
    """Format chat ``records`` (conv_id, record) and sum up each one as it reads back from the formatted text."""
    made = format_chats(canonical_turns(records))
    back = made.select("conv_id", "formatted", parse_chats(F.col("formatted")).alias("turns"), masked_text(F.col("formatted"), F.col("loss_mask")).alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
