"""Secret scanning: known credential forms, and strings too random to be words.

Fixed patterns find assigned passwords and tokens, access key ids and long
hexadecimal strings. A second search looks at long strings of each character
class and slides a window over them: the Shannon entropy of the window is kept
up to date from the counts of the character that leaves and the one that
enters. Strings whose entropy peaks above the limit of their class are
reported too, unless the allow-list explains them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.llm.columns import let, match_spans, read_table

ASSIGN = (
    "(?i)(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"

WINDOW = 24
#: Character class -> (pattern of its strings, least peak entropy in bits per character).
CLASSES = {
    "random_hex": ("(?<![A-Za-z0-9])[0-9A-Fa-f]{24,}(?![A-Za-z0-9])", 3.0),
    "random_base64": ("[A-Za-z0-9+/_=-]{24,}", 4.0),
}
SEPARATORS = "[/_=-]+"
#: A string is harmless if all its parts between separators are words of one case or numbers (slugs, paths, record
#: numbers), or if it is a UUID. Parts are matched one by one: Java's matcher recurses for every repetition of a group,
#: and a long string would exhaust its stack.
PLAIN_PART = "^(?:[A-Za-z]?[a-z]*|[A-Z]+|[0-9]+)$"
UUID = "^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$"
#: A part between separators that is marked as a documentation sample; the other parts are judged without it.
SAMPLE = "(?i)(?<![^/_=-])[^/_=-]*?(?:example|sample|placeholder)[^/_=-]*"


def harmless(word: Column) -> Column:
    """Whether the allow-list explains a string that looks random."""
    return word.rlike(UUID) | F.forall(F.split(word, SEPARATORS), lambda part: part.rlike(PLAIN_PART))


def peak_entropy(word: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` characters of an ASCII string.

    The state holds one count per character and the sum of c * log2(c) over
    the counts; a step moves one character out and one in, so only their two
    terms change. A string shorter than the window is one window.
    """
    def term(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))

    def change(state: Column, code: Column, by: int) -> Column:
        count = F.get(state["counts"], code)
        counts = F.transform(state["counts"], lambda c, i: F.when(i == code, c + by).otherwise(c))
        return F.when(code.isNull(), state).otherwise(
            F.struct(
                counts.alias("counts"),
                (state["total"] - term(count) + term(count + by)).alias("total"),
                state["least"].alias("least"),
            )
        )

    def slide(codes: Column) -> Column:
        size = F.least(F.size(codes), F.lit(window))
        steps = F.transform(
            codes, lambda c, i: F.struct(c.alias("enter"), F.when(i >= window, F.get(codes, i - window)).alias("leave"), (i >= size - 1).alias("full"))
        )
        start = F.struct(
            F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"), F.lit(float("inf")).alias("least")
        )

        def step(state: Column, move: Column) -> Column:
            moved = let(change(state, move["leave"], -1), lambda left: change(left, move["enter"], 1))
            return let(moved, lambda now: F.struct(
                now["counts"].alias("counts"),
                now["total"].alias("total"),
                F.when(move["full"], F.least(now["least"], now["total"])).otherwise(now["least"]).alias("least"),
            ))

        return F.aggregate(steps, start, step, lambda s: F.log2(size.cast("double")) - s["least"] / size)

    return let(F.transform(F.split(word, ""), lambda c: F.ascii(c)), slide)


def _random(least: float, window: int) -> Callable[[Column], Column]:
    def judge(rest: Column) -> Column:
        return (F.length(rest) >= WINDOW) & ~harmless(rest) & (peak_entropy(rest, window) >= least)

    return lambda word: let(F.regexp_replace(word, SAMPLE, ""), judge)


def find_secrets(text: Column, window: int = WINDOW) -> dict[str, Column]:
    """Kind -> array of spans (start, end, word) in ``text``; a missing text is empty."""
    text = F.coalesce(text, F.lit(""))
    kinds = {
        "assign": match_spans(text, ASSIGN, lambda w: F.length(F.regexp_extract(w, ASSIGN, 2)) >= 6),
        "access": match_spans(text, ACCESS),
        "hex": match_spans(text, HEX),
    }
    return kinds | {
        kind: match_spans(text, pattern, _random(least, window)) for kind, (pattern, least) in CLASSES.items()
    }


def _listed(kinds: dict[str, Column]) -> Column:
    """kind:start:end of all spans by start, then kind in the given order, comma-joined."""
    def tag(spans: Column, kind: str, rank: int) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    tagged = [tag(spans, kind, rank) for rank, (kind, spans) in enumerate(kinds.items())]
    return F.array_join(F.transform(F.array_sort(F.concat(*tagged)), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_documents(docs: DataFrame) -> DataFrame:
    """One row per document: counts of the fixed forms, the digest of their spans, and all spans as text."""
    found = docs.select("doc_id", *(spans.alias(kind) for kind, spans in find_secrets(F.col("text")).items()))
    fixed = {kind: F.col(kind) for kind in ("assign", "access", "hex")}
    return found.select(
        "doc_id",
        *(F.size(spans).cast("bigint").alias(f"n_{kind}") for kind, spans in fixed.items()),
        F.sha2(_listed(fixed), 256).alias("base_sha256"),
        _listed(fixed | {kind: F.col(kind) for kind in CLASSES}).alias("spans"),
    )


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return scan_documents(read_table(spark, folder, "documents"))
