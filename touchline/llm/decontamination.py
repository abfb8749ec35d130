"""Finding benchmark questions in a corpus, even with other numbers, names or units in them.

Texts are split into tokens, and each number, name and unit becomes a typed placeholder. Windows of
these templates are hash-joined with those of the benchmark. A match whose slots were refilled
counts only if they were refilled consistently, as in a re-parameterised question. Built-in
functions do all the work, and no text is shuffled while the benchmark is small enough to broadcast.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    flatten,
    isnotnull,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    sort_array,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from touchline.llm.frames import (
    with_document_keys,
    join_lookup,
    materialize,
    text_key,
    sanitize_text,
)
from touchline.operators.joins import attach, may_broadcast

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

BROADCAST_WINDOWS = 100_000
BROADCAST_HASHES = 10_000_000

# A word, a number with its separators, or a currency or percent sign.
_TOKEN = r"\p{L}[\p{L}\p{M}]*+|\p{Nd}++(?:[.,]\p{Nd}++)*+|[\p{Sc}%]"
# Numbers written as words.
_NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)
# Units of length, mass, volume, time and money: first those with a plural in -s, then the others.
_REGULAR_UNITS = (
    """millimeter centimeter meter kilometer millimetre centimetre metre kilometre
    yard mile gram kilogram ounce pound ton tonne milliliter liter millilitre litre cup pint gallon
    second minute hour day week month year cent dollar euro rupee degree""".split()
)
_OTHER_UNITS = (
    """mm cm m km inch inches foot feet ft mph mg g kg oz lb lbs ml l sec min h hr hrs
    yen usd eur gbp percent % $ € £ ¥ ₹""".split()
)
_UNITS = [*_REGULAR_UNITS, *(unit + "s" for unit in _REGULAR_UNITS), *_OTHER_UNITS]
# Words that open sentences and questions, and are no names for all their capital letter.
_SENTENCE_STARTERS = (
    """a after all an and are as at before but by calculate can compute did do does each
    every find for from given he her his how i if in is it its let no of on or she so solve suppose
    that the their then there these they this to was we were what when where which while who why
    with you""".split()
)


@dataclass(frozen=True)
class ContaminationCriteria:
    """What it takes to call a document contaminated by an item.

    Matching windows of `window` tokens must cover `min_tokens` of the item's tokens, or
    `min_percent` of them. A shorter item is one window. One with fewer than `shortest_item` tokens
    would turn up in any text, and is no evidence.
    """

    window: int = 8
    min_tokens: int = 13
    min_percent: int = 50
    shortest_item: int = 5


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    evidence: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """One row per row of `docs`, saying which `item_id`s of `benchmark` its text holds.

    The columns are `doc_id`, `contaminated`, `item_ids`, `matched_tokens` (the most of any item)
    and `reparameterised` (some item appears with other slot values). Case, punctuation and spacing
    do not matter.

    Null texts on either side are empty and match nothing. Rows that share a `doc_id`, null or not,
    are each judged by their own text. An item with a null id contaminates but is not listed. Other
    columns are ignored. No documents give no rows, and no items leave every document clean.
    """
    found = (
        _find_matches(docs, benchmark, evidence)
        .groupBy("doc_id", "text_key")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("covered").alias("matched_tokens"),
            bool_or("refilled").alias("reparameterised"),
        )
    )
    rows = docs.select("doc_id", text_key().alias("text_key"))
    return attach(rows, found, ["doc_id", "text_key"]).select(
        "doc_id",
        isnotnull("matched_tokens").alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("matched_tokens", lit(0)).cast("long").alias("matched_tokens"),
        coalesce("reparameterised", lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    evidence: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """The rows that `find_contamination` calls clean, with their own columns unchanged."""
    key = ["doc_id", "text_key"]
    found = materialize(
        _find_matches(docs, benchmark, evidence).select(*key).distinct(), "contaminated"
    )
    return join_lookup(with_document_keys(docs), found, key, "left_anti").select(
        "row.*"
    )


def _tokenise(texts: DataFrame, *identity: Column | str) -> DataFrame:
    """Each text's `tokens` as written, and as lower-case `words`."""
    tokens = regexp_extract_all(sanitize_text(), lit(_TOKEN), 0)
    rows = texts.select(*identity, tokens.alias("tokens"))
    return rows.withColumn("words", transform("tokens", lambda token: lower(token)))


def _build_template(with_names: bool = True) -> Column:
    """The `words`, with placeholders. A name has a capital first letter but is not all capitals."""

    def canonical(token: Column, word: Column) -> Column:
        # An ordinary word gets through on comparisons and one lookup. The colon follows the digits.
        listed = when(word.isin(_UNITS), UNIT).otherwise(NUMBER)
        form = when((word < ":") & (word >= "0"), NUMBER)
        form = form.when(word.isin(*_NUMBER_WORDS, *_UNITS), listed)
        if with_names:
            capital = (token != word) & (F.ascii(token) != F.ascii(word))
            form = form.when(
                capital & ~word.isin(_SENTENCE_STARTERS) & (token != upper(token)), NAME
            )
        return form.otherwise(word)

    return zip_with("tokens", "words", canonical)


def _with_template_hashes(rows: DataFrame) -> DataFrame:
    """Add the `hashes` of the `template`, so that no form is read again by each of its windows."""
    return rows.withColumn("hashes", transform("template", lambda form: xxhash64(form)))


def _sliding_windows(rows: DataFrame) -> DataFrame:
    """Each window of `width` tokens: its `place`, its `forms`, their `hash`, and its `values`."""
    last = F.size("hashes") - col("width")
    rows = rows.withColumn("place", explode(when(last >= 0, sequence(lit(0), last))))
    sliced = "template", "hashes", "words"
    forms, hashes, values = (
        F.slice(name, col("place") + 1, "width") for name in sliced
    )
    windows = rows.withColumns(
        {"forms": forms, "hash": xxhash64(hashes), "values": values}
    )
    return windows.drop("tokens", *sliced)


def _benchmark_windows(
    benchmark: DataFrame, evidence: ContaminationCriteria
) -> DataFrame:
    """The benchmark's windows. A copy in one case shows no names, so each is also kept without."""
    items = _tokenise(benchmark, "item_id", text_key().alias("item_key"))
    items = (
        items.withColumn("item_tokens", F.size("words"))
        .where(col("item_tokens") >= max(1, evidence.shortest_item))
        .withColumn("width", least("item_tokens", lit(evidence.window)))
        .withColumn(
            "template",
            explode(array(_build_template(), _build_template(with_names=False))),
        )
    )
    renamed = {name: f"item_{name}" for name in ("place", "forms", "values")}
    return (
        _sliding_windows(_with_template_hashes(items))
        .withColumnsRenamed(renamed)
        .distinct()
    )


def _join_window_index(windows: DataFrame, index: DataFrame, size: int) -> DataFrame:
    """Broadcast a small index. Of a larger one, the hashes alone keep misses from the shuffle."""
    if may_broadcast(index.sparkSession, size, BROADCAST_WINDOWS):
        index = broadcast(index)
    elif may_broadcast(index.sparkSession, size, BROADCAST_HASHES):
        windows = windows.join(broadcast(index.select("hash")), "hash", "left_semi")
    return windows.join(index, "hash")


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, evidence: ContaminationCriteria
) -> DataFrame:
    """Each text with each item that contaminates it, and how many of its tokens are `covered`."""
    index = materialize(_benchmark_windows(benchmark, evidence), "benchmark")
    size, widths = index.agg(count("*"), collect_set("width")).first()
    texts = _tokenise(docs, "doc_id", text_key().alias("text_key"))
    texts = _with_template_hashes(
        texts.withColumn("template", _build_template())
    ).withColumn("width", explode(lit(sorted(widths)).cast("array<int>")))
    hits = _join_window_index(
        _sliding_windows(texts).drop("forms"), index.drop("width"), size
    )

    slots = F.filter(
        arrays_zip("item_forms", "item_values", "values"),
        lambda slot: slot["item_forms"].isin(NUMBER, NAME, UNIT),
    )
    hits = hits.withColumns(
        {"slots": slots, "verbatim": col("values") == col("item_values")}
    )
    # A window of hardly anything but slots fits every table of figures or list of names.
    hits = hits.where(col("verbatim") | (4 * F.size("slots") < 3 * col("width")))

    # Windows at one offset between text and item are one occurrence. All of its sets are bounded
    # by the length of the item, however often the row or the passage is repeated.
    pair = ["doc_id", "text_key", "item_id", "item_key", "item_tokens"]
    span = sequence("item_place", col("item_place") + col("width") - 1)
    occurrences = hits.groupBy(*pair, col("place") - col("item_place")).agg(
        _union_arrays(span).alias("matched"),
        _union_arrays(when(col("verbatim"), span)).alias("copied"),
        _union_arrays(col("slots")).alias("slots"),
    )
    consistent = _has_consistent_substitutions(col("slots"))
    changed = exists("slots", lambda slot: slot["values"] != slot["item_values"])
    matches = occurrences.groupBy(*pair).agg(
        F.size(
            _union_arrays(when(consistent, col("matched")).otherwise(col("copied")))
        ).alias("covered"),
        bool_or(consistent & changed).alias("refilled"),
    )
    enough = 100 * col("covered") >= evidence.min_percent * col("item_tokens")
    return matches.where(enough | (col("covered") >= evidence.min_tokens))


def _union_arrays(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _has_consistent_substitutions(slots: Column) -> Column:
    """Whether each value of the item has one replacement, and no two names have become one.

    Two quantities may be equal by chance, so one number or unit may part into two.
    """
    names = F.filter(slots, lambda slot: slot["item_forms"] == NAME)

    def surplus(pairs: Column, side: str) -> Column:
        return F.size(pairs) - F.size(array_distinct(pairs[side]))

    names_agree = (surplus(names, "item_values") == 0) & (surplus(names, "values") == 0)
    return names_agree & (surplus(slots, "item_values") <= 1)
