"""Line-first cleaning and quality rules, in DataFrame expressions only.

Rules look at one line at a time: does it end like a sentence, is it
navigation, is it boilerplate, is it mostly symbols. Failing lines go; a
document that loses too much of its text goes as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Words in a window whose repetition counts.
WINDOW = 5
MIN_WORDS = 10
MOST_REPEATED = 20  # percent of the words
#: A document must keep this share of its characters in words.
LEAST_KEPT = 0.5
#: A line with this many characters is prose even without a closing mark.
PROSE_CHARS = 40
#: A line with this many characters is neither navigation nor a notice.
LONG_LINE = 300
#: Characters that a line needs for each of its symbols.
CHARS_PER_SYMBOL = 15

SPACES = " \t\n\v\f\r"
ENDS_LIKE_A_SENTENCE = r"[.!?:;,…。！？][\"'”’»)\]]*$"
NAVIGATION = r"(?i)^\W*(home|menu|log ?in|log ?out|sign ?(in|up)|register|search|next|previous|back to top|share|read more|skip to content|site ?map)\b[^.!?]{0,40}$|\S\s*[|»›>]\s*\S[^.!?]{0,60}[|»›>]"
#: Quoted words: « so », »so«, and »so» with the marks tight against the words.
QUOTED = r"«[^«»]*»|»[^«»]*«|(?<!\S)»(?=\S)[^«»]*(?<=\S)»(?!\w)|‹[^‹›]*›|›[^‹›]*‹|(?<!\S)›(?=\S)[^‹›]*(?<=\S)›(?!\w)"
#: Phrases of notices, with the words that usually come with them.
BOILERPLATE = (
    r"(?i)((©|\(c\)|\bcopyright\b)[^!?]{0,60}?)?\ball rights reserved\b"
    r"|\b(lorem ipsum( dolor sit amet)?(,? consectetur adipiscing elit)?"
    r"|((please|you (must|need to)|must) )?(enable|turn on|activate|requires?) javascript( (in|on) your browser)?( to \w+( (this|our|the) \w+)?)?"
    r"|javascript (is|must be|has to be|needs to be) (currently )?(disabled|enabled|required|turned off|turned on|not (enabled|supported|available))( (in|on) your browser)?|javascript"
    r"|((this|our) (web)?site uses cookies|we use cookies)|accept (all )?cookies|(our |the )?cookie policy"
    r"|by (using|continuing|signing up|visiting|browsing)[^,.!?]{0,40},? you (agree|accept|consent)( to)?"
    r"|((please )?(read|see|view) )?(our |the )?(privacy policy|terms of (use|service))|subscribe to our newsletter)\b"
)


def _repeated_words(hashes: str, ordered: str) -> Column:
    """Words covered by windows whose hash occurs twice or more, from the windows sorted by hash."""
    windows = F.col(ordered)

    def same(i: Column) -> Column:
        return F.coalesce(F.get(windows, i)["hash"] == F.get(windows, i + 1)["hash"], F.lit(False))

    places = F.sort_array(F.filter(F.transform(windows, lambda w, i: F.when(same(i - 1) | same(i), w["at"])), lambda p: p.isNotNull()))
    # Each window adds what lies before the next one's start.
    covered = F.aggregate(
        places,
        F.struct(F.lit(0).alias("sum"), F.lit(-WINDOW).alias("last")),
        lambda s, p: F.struct((s["sum"] + F.least(F.lit(WINDOW), p - s["last"])).alias("sum"), p.alias("last")),
        lambda s: s["sum"],
    )
    return F.when(F.col(ordered).isNull(), 0).otherwise(covered).cast("long")


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """(row, body, lines, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words).

    ``row`` is the whole input row; a null text counts as empty.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.coalesce(docs[text].cast("string"), F.lit("")).alias("body"))
    bare = F.btrim("body", F.lit(SPACES))
    split = rows.select(
        "*",
        F.when(bare != "", F.split(bare, GAP)).otherwise(F.array().cast("array<string>")).alias("words"),
        F.filter(F.split("body", "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    hashed = split.select(
        "row",
        "body",
        "lines",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    # One word, two, four, then five words in a row.
    after = lambda name, k: F.slice(name, k + 1, F.greatest(F.size(name) - k, F.lit(0)))
    pair = lambda a, b: F.xxhash64(a, b)
    hashed = (
        hashed.withColumn("joined", F.zip_with("hashes", after("hashes", 1), pair))
        .withColumn("joined", F.zip_with("joined", after("joined", 2), pair))
        .withColumn("joined", F.zip_with("joined", after("hashes", WINDOW - 1), pair))
        .withColumn("hashes", F.slice("joined", 1, F.greatest(F.size("joined") - WINDOW + 1, F.lit(0))))
    )
    # Only texts in which some window repeats are sorted.
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    sorted_windows = F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    return hashed.withColumn("ordered", F.when(repeats, sorted_windows)).select(
        "row",
        "body",
        "lines",
        "n_words",
        "word_chars",
        F.regexp_count("body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words("hashes", "ordered").alias("n_repeat_words"),
    )


def good_line(line: Column) -> Column:
    """Whether a line passes every line rule."""
    size = F.length(line)
    sentence = (size >= PROSE_CHARS) | F.right(F.rtrim(line), F.lit(8)).rlike(ENDS_LIKE_A_SENTENCE)
    clean = F.regexp_count(line, F.lit(SYMBOLS)) * CHARS_PER_SYMBOL <= size
    # Guillemets around quoted words separate nothing.
    navigation = line.rlike(NAVIGATION) & F.regexp_replace(line, QUOTED, "“”").rlike(NAVIGATION)
    # A notice is mostly made of such phrases; prose may mention one.
    notice = line.rlike(BOILERPLATE) & (2 * F.length(F.regexp_replace(line, BOILERPLATE, "")) < size)
    return sentence & clean & ((size >= LONG_LINE) | ~(navigation | notice))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """(row, cleaned, measures..., base_failed, kept) for every row of ``docs``.

    ``cleaned`` holds the lines that pass, joined by line breaks. A document
    fails with fewer than 10 words, with more than 20 % of its words in
    repeated 5-word windows, or when the lines that pass keep less than half
    of its characters. Null and empty texts fail. Repeated rows are judged
    alike; an empty table gives no rows.
    """
    # Always true. A row number cannot move below the steps above, so a filter on `kept` reads the
    # finished verdict; otherwise the optimiser copies every measure into the filter, many times over.
    settled = F.monotonically_increasing_id() >= 0
    judged = text_measures(docs).withColumn("good", F.filter("lines", good_line))
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (
        judged.withColumn("cleaned", F.array_join("good", "\n"))
        .withColumn("base_failed", base)
        .withColumn("kept", settled & ~F.col("base_failed") & (F.length("cleaned") >= LEAST_KEPT * F.length(F.array_join("lines", "\n"))))
        .drop("lines", "good", "body")
    )


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with failing lines removed from ``text`` and ``n_chars`` counted anew."""
    kept = quality_verdicts(docs).where("kept")
    new = {"text": F.col("cleaned"), "n_chars": F.length("cleaned").cast("long")}
    return kept.select(*[new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns])
