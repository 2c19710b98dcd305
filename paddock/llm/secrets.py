"""Secret scanning: fixed patterns, and values near credential words that are hard to guess.

Fixed patterns find assignments, cloud access keys and long hexadecimal runs.
Values that follow a credential word in any other form are judged by what an
attacker would need to guess them: dynamic programming finds the cheapest way
to build the value from words, dates, repeats, keyboard walks and brute force.
The words are those of the scanned documents themselves, ranked by how many hold them.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.rows import stored, struct_array, table, text_function

KINDS = ("assign", "access", "hex", "guess")

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.IGNORECASE | re.ASCII)
ASSIGNED_LETTERS = 6
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
ACCESS_KEY_LETTERS = 20
HEX_RUN = re.compile(r"[0-9a-f]{24,}")

#: A credential word, at most three short words or signs between, and a value without spaces.
#: The value is only looked at, since it may be the next credential word.
LETTER = "A-Za-zÀ-ɏ"
CREDENTIAL = (rf"(?<![{LETTER}])(?:password|passwd|passphrase|pwd|secret|token|api[_ -]?key|credentials?|bearer|auth)"
              rf"(?![{LETTER}])")
BETWEEN = r"""["']?\x20?(?:(?:is|was|key|to|of)\x20|[:=>]{1,2}\x20?){0,3}["'`]?"""
VALUE = "[!-~À-ɏ]{6,}"
CONTEXT = re.compile(f"{CREDENTIAL}(?={BETWEEN}({VALUE}))", re.IGNORECASE | re.ASCII)

#: Words as they stand in prose, in small letters or with a capital first.
PLAIN_WORD = rf"(?<![{LETTER}0-9])[A-ZÀ-Þ]?[a-zß-ɏ]{{2,29}}(?![{LETTER}0-9])"
WORD_LETTERS = 30

#: Words learned from documents, the most frequent ones; bounds what is sent to every task to a few megabytes.
LEARNED_WORDS = 100_000

#: Values that take at least this many guesses, as a power of ten, count as secrets.
SECRET_LOG_GUESSES = 9.0

#: Frequent words of passwords and of credential contexts, most frequent first.
COMMON_WORDS = """password admin welcome login letmein qwerty dragon monkey master shadow secret user test guest
root default changeme hello love sunshine princess football baseball summer winter spring autumn
the and for with this that from your not here example token key value string null none true false
dev prod server service account access public private
have will can all one has was were been are but they she his her their what which when where who how why
about into over after before between under again then than there these those some any each every other more
most many much such only also very just even still never always often sometimes usually required optional
important necessary possible available different special general common certain known unknown hidden safe
secure strong weak correct wrong invalid expired missing stored shared changed updated created removed deleted
encrypted protected generated provided used using needed given sent received returned called based
people person man woman child children family friend friends world country city house home school work
business company government system program question answer problem result reason number name place point part
group story history information message email address phone website internet computer network database
application security authentication authorization authenticated authorized management manager protection
policy policies reset recovery verification request response header headers parameter parameters field fields
string strings variable configuration settings setting option options file files folder document documents
ingredient ingredients recipe weapon agent agents society meeting garden police ballot mission
should would could might must shall because while during without within against through however therefore
between together something anything nothing everything someone anyone everyone
morning evening night today tomorrow yesterday monday tuesday wednesday thursday friday saturday sunday
january february march april may june july august september october november december""".split()
WORD_RANK = {word: rank for rank, word in reversed([*enumerate(COMMON_WORDS, 1)])}

#: Rows of a keyboard; a walk follows one of them in either direction.
KEYBOARD_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
NEIGHBOURS = {pair for row in KEYBOARD_ROWS for line in (row, row[::-1]) for pair in zip(line, line[1:])}
LOOKALIKES = str.maketrans("013457@$!", "oieastasi")

DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?"
                  r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")

FOUND = pa.struct([
    ("kinds", pa.list_(pa.string())), ("starts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
])


def _segments(value: str, ranks: dict[str, int]) -> Iterator[tuple[int, int, float]]:
    """Start, end and log10 of the guesses for every span that a guesser would not try by brute force."""
    lower = value.lower()
    plain = lower.translate(LOOKALIKES)
    for start in range(len(value)):
        for end in range(start + 3, min(len(value), start + WORD_LETTERS) + 1):
            for text, more in ((lower, 0.0), (plain, 0.6)):
                if (rank := ranks.get(text[start:end])) is not None:
                    yield start, end, math.log10(rank) + more + (0.3 if value[start:end] != text[start:end] else 0)
                    break
        if match := DATE.match(value, start):
            yield start, match.end(), math.log10(365 * 120) if match.end() - start > 4 else math.log10(120)
    start = 0
    for end in range(1, len(value) + 1):
        if end == len(value) or (lower[end - 1], lower[end]) not in NEIGHBOURS:
            if end - start >= 3:
                yield start, end, math.log10(94 * (end - start))
            start = end
    for match in re.finditer(r"(.{1,20}?)\1+", value):
        unit = len(match[1])
        if match.end() - match.start() >= 3:
            cost = guess_cost(match[1], ranks) if unit < len(value) else 2.0 * unit
            yield match.start(), match.end(), cost + math.log10((match.end() - match.start()) / unit)


def guess_cost(value: str, ranks: dict[str, int] = WORD_RANK) -> float:
    """log10 of the guesses for the cheapest segmentation of ``value``.

    ``best[i]`` is the least cost of the first ``i`` characters.  By brute force
    a digit takes 10 guesses, a small letter 26 and anything else 52; every
    other segment also costs the choice of its kind.
    """
    ending: dict[int, list[tuple[int, float]]] = {}
    for start, end, cost in _segments(value, ranks):
        ending.setdefault(end, []).append((start, cost))
    best = [0.0]
    for end in range(1, len(value) + 1):
        letter = value[end - 1]
        forced = 1.0 if letter.isdigit() else math.log10(26) if letter.islower() else math.log10(52)
        best.append(min([best[end - 1] + forced, *(best[s] + cost + 0.3 for s, cost in ending.get(end, []))]))
    return best[-1]


def learn_words(docs: DataFrame, text: str = "text", many: int = LEARNED_WORDS) -> dict[str, int]:
    """Ranks of COMMON_WORDS and of at most ``many`` words that most documents hold.

    Words that equally many documents hold are taken all or none, so only chosen ones reach the driver.
    Values behind credential words don't count, so a secret can't make itself a word.
    """
    prose = F.regexp_replace(F.col(text), f"(?i)(?:{CREDENTIAL}{BETWEEN}){{1,8}}{VALUE}", " ")
    words = F.array_distinct(F.regexp_extract_all(prose, F.lit(PLAIN_WORD), F.lit(0)))
    counts = docs.select(F.explode(words).alias("word")).groupBy(F.lower("word").alias("word")).count()
    counts = stored(counts, "word-counts")
    levels = sorted(map(tuple, counts.groupBy("count").agg(F.count("word")).collect()), reverse=True)
    taken = [level for (level, _), total in zip(levels, accumulate(n for _, n in levels)) if total <= many]
    rows = counts.where(F.col("count") >= taken[-1]).collect() if taken else []
    ranks = {word: rank for rank, (_, word) in enumerate(sorted((-r["count"], r.word) for r in rows), 1)}
    return ranks | {word: min(rank, ranks.get(word, rank)) for word, rank in WORD_RANK.items()}


def find_secrets(text: str, ranks: dict[str, int] = WORD_RANK) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in code points, by start and then kind.

    ``guess`` spans come on top of the fixed patterns, and only where a value
    doesn't overlap one of those.
    """
    found = [("assign", m.start(), m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= ASSIGNED_LETTERS]
    found += [("access", m.start(), m.end()) for m in ACCESS_KEY.finditer(text)
              if m.end() - m.start() >= ACCESS_KEY_LETTERS]
    found += [("hex", m.start(), m.end()) for m in HEX_RUN.finditer(text)]
    fixed = sorted(s[1:] for s in found)
    starts, reach = [s[0] for s in fixed], list(accumulate((s[1] for s in fixed), max))
    guessed = 0
    for match in CONTEXT.finditer(text):
        value = match[1].rstrip("\"'`.,;:!?)]}")
        start, end = match.start(1), match.start(1) + len(value)
        before = bisect_left(starts, end)
        overlaps = start < guessed or before and reach[before - 1] > start
        if len(value) >= ASSIGNED_LETTERS and not overlaps and guess_cost(value, ranks) >= SECRET_LOG_GUESSES:
            found.append(("guess", start, end))
            guessed = end
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def scan(docs: DataFrame, text: str = "text", name: str = "secrets") -> DataFrame:
    """``docs`` with a column of the secrets in every whole text.

    The new column ``name`` replaces one of that name and holds the parallel
    arrays ``kinds``, ``starts`` and ``ends``, empty for a null or empty text.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(learn_words(docs, text))

    def apply(texts: list) -> pa.Array:
        found = [find_secrets(t, ranks.value) if t else [] for t in texts]
        return struct_array(FOUND, {"kinds": [[x[0] for x in f] for f in found],
                                    "starts": [[x[1] for x in f] for f in found],
                                    "ends": [[x[2] for x in f] for f in found]})

    return docs.withColumn(name, text_function(lambda: apply, FOUND)(F.col(text)))


def redact(docs: DataFrame, text: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping ones by a single mask."""
    ranks = docs.sparkSession.sparkContext.broadcast(learn_words(docs, text))

    def apply(texts: list) -> pa.Array:
        return pa.array([t and mask_secrets(t, mask, ranks.value) for t in texts], pa.string())

    return docs.withColumn(text, text_function(lambda: apply, pa.string())(F.col(text)))


def mask_secrets(text: str, mask: str, ranks: dict[str, int] = WORD_RANK) -> str:
    parts, at = [], 0
    for _, start, end in find_secrets(text, ranks):
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _listed(spans) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kinds, s.starts, s.ends)), ",")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts by kind and the spans of all secrets for every document."""
    docs = scan(table(spark, base_dir, "documents").select("doc_id", "text"))
    spans = F.arrays_zip("secrets.kinds", "secrets.starts", "secrets.ends")
    fixed = F.filter("spans", lambda s: s.kinds != "guess")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kinds == kind)).cast("bigint")
    return docs.select("doc_id", spans.alias("spans")).select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(_listed(fixed), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
        count("guess").alias("n_guess"))
