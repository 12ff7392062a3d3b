"""Finding and masking credentials in text columns.

Two detectors run over every whole text. Patterns find assignments to secret
names, cloud access keys and long hexadecimal runs. A sliding window finds
strings that no pattern names: over each long run of key characters it keeps the
Shannon entropy of the last ``WINDOW`` characters, updated by the one character
that enters and the one that leaves, and reports where it exceeds what the run's
character class allows in ordinary text and the neighbouring characters are not
those of words. Words are told by their letter pairs, so a key of letters alone is
found, and so is one inside a path of words. An allow list cuts out strings that look
random but are no secrets; what stands beside them is still searched.

Spans count Unicode characters from 0, the end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import inf, log2
from string import ascii_letters, digits

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from caseflow.llm.common import read

SECRET_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ASSIGNED_LENGTH = 12
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX_RUN = re.compile(r"[0-9a-f]{16,}")
PATTERN_KINDS = ("assign", "access", "hex")

WINDOW = 20
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}")
# Bits per character above which a window is random, by what its run is made of.
# A window of 20 distinct characters has 4.3 bits; 20 random hex digits have about 3.3.
CLASSES = (
    ("random_hex", re.compile(r"[0-9A-Fa-f]+"), 3.0),
    ("random_letters", re.compile(r"[A-Za-z]+"), 3.2),
    ("random_alnum", re.compile(r"[A-Za-z0-9]+"), 3.7),
    ("random_base64", re.compile(r"[A-Za-z0-9+/_=-]+"), 3.9),
)
ENTROPY_KINDS = tuple(kind for kind, _, _ in CLASSES)
KINDS = PATTERN_KINDS + ENTROPY_KINDS
PIECE = re.compile(rf"[A-Za-z0-9]{{{WINDOW},}}")
# Strings that score high without being secrets: identifiers in UUID form, and keys that
# end in EXAMPLE or EXAMPLEKEY as cloud manuals print them.
ALLOWED = re.compile(
    r"""(?<![0-9A-Za-z])[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}(?![0-9A-Za-z])
    |(?<![0-9A-Za-z+/])(?:A[KS]IA[A-Z0-9]{9}EXAMPLE|[0-9A-Za-z+/]{29,30}[0-9A-Za-z]EXAMPLEKEY)(?![0-9A-Za-z+/])""",
    re.VERBOSE,
)

# How much likelier than by chance a letter follows another in words of English, German,
# French, Spanish, Italian, Portuguese and Dutch: powers of two from -4 (0) to 4 (8), a row
# for each first letter and a digit for each second one.
LETTER_PAIRS = """
    34451243424556130655332032 72116012620511610532502030 60305006504300600425400000 61027012620211610331411011
    33443332413546231664231312 61136521710412620534401020 62126034502324520542602010 70016001601323600424502010
    53545340023546531455141113 72136222614123520231521012 71016114503312620344503020 62136222611521520034420030
    75116110600241550132401010 61465362523113510156320022 23443231313556341654432011 60226113501510640634500010
    51223111411212322222812111 62346131603343520444421021 51516114603321541156511031 60217104600311510544401021
    54435231523556240655122122 71117110600202610321310010 71126123601214510321401020 63535222612222461236422232
    72225131512344540354512011 72216123621222511222513024
""".split()


def _pair_score(a: str, b: str) -> int:
    """Above 0 for neighbours usual in words and ordered alphabets, below 0 for unusual ones."""
    if not (a.isalnum() and b.isalnum()):
        return 0
    if ord(b) == ord(a) + 1:
        return 1 if a.isdigit() else 3
    if a.isdigit() or b.isdigit():
        return -1 if a.isdigit() and b.isdigit() else -2
    if a.islower() and b.isupper():
        return -2
    return int(LETTER_PAIRS[ord(a.lower()) - 97][ord(b.lower()) - 97]) - 4


# Pair scores of a window of words and ordered characters add up to this or more.
WORDLIKE = -4
KEY_CHARACTERS = ascii_letters + digits + "+/_=-"
PAIR_SCORES = {a + b: _pair_score(a, b) for a in KEY_CHARACTERS for b in KEY_CHARACTERS}

SPANS = "array<struct<kind:string,start:int,end:int>>"
Span = tuple[str, int, int]


def _entropy_spans(run: str, offset: int, kind: str, least: float, wordlike: float = inf) -> Iterator[Span]:
    """Stretches of a run covered by windows whose entropy is at least ``least``.

    Windows whose pair scores add up to ``wordlike`` or more do not count.
    """
    counts: dict[str, int] = {}
    total = 0.0  # of c * log2(c) over the characters in the window
    pairs = [0, *(PAIR_SCORES[run[i : i + 2]] for i in range(len(run) - 1))]
    score = 0  # of the pairs in the window
    begun = ended = -1
    for i, char in enumerate(run):
        c = counts.get(char, 0)
        counts[char] = c + 1
        total += (c + 1) * log2(c + 1) - (c * log2(c) if c else 0)
        score += pairs[i]
        if i >= WINDOW:
            old = run[i - WINDOW]
            c = counts[old]
            counts[old] = c - 1
            total += ((c - 1) * log2(c - 1) if c > 1 else 0) - c * log2(c)
            score -= pairs[i - WINDOW + 1]
        if i >= WINDOW - 1 and score < wordlike and log2(WINDOW) - total / WINDOW >= least:
            if begun >= 0 and i - WINDOW + 1 > ended:
                yield kind, offset + begun, offset + ended
                begun = -1
            begun = i - WINDOW + 1 if begun < 0 else begun
            ended = i + 1
    if begun >= 0:
        yield kind, offset + begun, offset + ended


def _random_spans(run: str, offset: int) -> Iterator[Span]:
    """Random stretches of a run, and of its pieces between signs by their own class."""
    cuts = [0, *(end for m in ALLOWED.finditer(run) for end in m.span()), len(run)]
    for begin, end in zip(cuts[::2], cuts[1::2]):
        part = run[begin:end]
        if len(part) < WINDOW:
            continue
        whole: list[Span] = []
        if not part.isalnum():
            kind, _, least = CLASSES[-1]
            whole = list(_entropy_spans(part, offset + begin, kind, least, WORDLIKE))
            yield from whole
        for m in PIECE.finditer(part):
            kind, _, least = next(c for c in CLASSES if c[1].fullmatch(m[0]))
            for span in _entropy_spans(m[0], offset + begin + m.start(), kind, least, WORDLIKE):
                if not any(a <= span[1] and span[2] <= b for _, a, b in whole):
                    yield span


def find_spans(text: str) -> list[Span]:
    """Every secret in a text, by start and then kind."""
    found: list[Span] = []
    lowered = text.lower()
    if any(name in lowered for name in SECRET_NAMES):
        found += [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= ASSIGNED_LENGTH]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span()) for m in HEX_RUN.finditer(text)]
    for m in CANDIDATE.finditer(text):
        found += _random_spans(m[0], m.start())
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def secret_spans(text: Column) -> Column:
    """Array of (kind, start, end) for a text column; empty for a null or empty text."""

    @F.pandas_udf(SPANS)
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t or "")] for t in texts])

    return run(text)


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in column ``text`` replaced by ``mask``.

    Overlapping spans become one mask. Long numbers count as hexadecimal runs, but are
    far more often data than keys, so a run of digits alone stays. All rows stay; a
    null text stays null.
    """

    @F.pandas_udf(StringType())
    def run(texts: pd.Series) -> pd.Series:
        def masked(whole: str | None) -> str | None:
            if not whole:
                return whole
            parts, at = [], 0
            for kind, start, end in find_spans(whole):
                if kind in ("hex", "random_hex") and whole[start:end].isdigit():
                    continue
                if start >= at:
                    parts += [whole[at:start], mask]
                at = max(at, end)
            return "".join(parts) + whole[at:]

        return pd.Series([masked(t) for t in texts], dtype=object)

    return docs.withColumn(text, run(F.col(text)))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per document: counts and digest of the pattern matches, and all spans."""
    found = read(spark, root, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in PATTERN_KINDS],
        F.sha2(_written(F.filter("found", lambda s: s["kind"].isin(*PATTERN_KINDS))), 256).alias("base_sha256"),
        _written(F.col("found")).alias("spans"),
    )
