"""Finding personal data by weak supervision, with built-in functions only.

Broad patterns propose spans. Regex, gazetteer and context labelers vote on them, and a classifier
that has been trained on those votes over the whole corpus decides.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careatlas.llm import word_lists
from careatlas.llm.spans import Pattern, find_matches, redact
from careatlas.llm.weak_supervision import LabelModel
from careatlas.sources.scratch import materialize

MIN_PROBABILITY = 0.6
CUE_WINDOW_WORDS = 3

_EMAIL_LOCAL_CHAR = r"[A-Za-z0-9._%+-]"
_CAPITALIZED = r"\p{Lu}\p{Ll}++"
_NAME_START = (
    rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?iu:{'|'.join(word_lists.PERSONAL_CUES['name'])}) )"
)

# Forms that are personal data for certain once their check has passed. The look-behinds and
# possessive repeats change no match; they keep the search linear and off the stack in long runs.
CERTAIN_PATTERNS = (
    Pattern(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    Pattern("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", hint="[0-9]"),
    Pattern("card", r"[0-9](?:[\x20-]?[0-9]){11,}+", hint="[0-9]"),
    Pattern("phone", r"\+[0-9][\x20().0-9-]+[0-9]", hint="[0-9]"),
)
# Forms that only the classifier can accept.
POSSIBLE_PATTERNS = (
    Pattern(
        "phone",
        r"(?<![\w.-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])",
        "[0-9]",
    ),
    Pattern("ssn", r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])", "[0-9]"),
    Pattern(
        "iban", r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", "[0-9]"
    ),
    Pattern("address", rf"(?<![\w.-])\d{{1,5}}(?: {_CAPITALIZED}){{2,4}}", "[0-9]"),
    Pattern("name", rf"{_NAME_START}{_CAPITALIZED}(?: {_CAPITALIZED}){{1,3}}"),
)
CERTAIN_KINDS = tuple(pattern.kind for pattern in CERTAIN_PATTERNS)

# How each kind is usually written.
TYPICAL_FORMATS = {
    "email": r".{1,64}@.*\.[A-Za-z]{2,}",
    "ip": r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.|$)){4}",
    "card": r"\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}|3\d{3}([ -]?)\d{6}\2\d{5}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{4}",
    "ssn": r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}",
    "iban": r"[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?\d){7,26}",
}

# The reliability that each labeler is expected to have before the corpus is seen.
LABELERS = {
    "usual_shape": 0.8,
    "passes_check": 0.95,
    "listed_word": 0.85,
    "unlisted_words": 0.7,
    "impersonal_word": 0.95,
    "personal_cue": 0.9,
    "impersonal_cue": 0.9,
}


def find_personal_data(
    docs: DataFrame, least_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """One row per span of personal data in each whole text, with its ``probability``.

    ``certain`` spans are always reported: email addresses, IPv4 addresses with parts up to 255,
    card numbers of 12 to 19 digits that pass Luhn's test, and international phone numbers of 9 to
    15 digits. The classifier adds near misses of those, names, street addresses, and national
    phone, social security and bank account numbers.

    A null or empty text has no spans, and an empty table gives an empty one. A repeated row repeats
    its spans. Spans of different kinds may overlap.
    """
    candidates = materialize(label_candidates(docs))
    probability = (
        LabelModel.fit(candidates, LABELERS).probability().alias("probability")
    )
    return candidates.select(
        "row.doc_id", "row", "kind", "rank", "start", "end", "certain", probability
    ).where(F.col("certain") | (F.col("probability") >= least_probability))


def redact_personal_data(
    docs: DataFrame, least_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Replace personal data by ``<KIND>``. All rows stay, and a null text stays null."""
    return redact(docs, find_personal_data(docs, least_probability))


def label_candidates(docs: DataFrame) -> DataFrame:
    """Every proposed span with its ``traits`` and the votes of the labelers, without its text."""
    kind, value, words, cues = map(F.col, ("kind", "value", "words", "cues"))
    described = find_matches(docs, CERTAIN_PATTERNS + POSSIBLE_PATTERNS).withColumns(
        {
            "certain": (F.col("rank") < len(CERTAIN_PATTERNS)) & _passes_check(value),
            "words": _words(value),
            "cues": F.slice(F.reverse(_words(F.col("before"))), 1, CUE_WINDOW_WORDS),
        }
    )
    usual = _select_by_kind(
        {k: value.rlike(f"^(?:{shape})$") for k, shape in TYPICAL_FORMATS.items()}
    )
    listed = _select_by_kind(
        {
            "name": _contains_any(words, word_lists.GIVEN_NAMES + word_lists.SURNAMES),
            "address": _contains_any(words, word_lists.STREET_TYPES),
            "email": _contains_any(words, word_lists.MAIL_PROVIDERS),
        }
    )
    announced = _select_by_kind(
        {k: _contains_any(cues, own) for k, own in word_lists.PERSONAL_CUES.items()}
    )
    impersonal = (kind == "name") & _contains_any(words, word_lists.IMPERSONAL_WORDS)
    votes = {
        "usual_shape": F.when(usual, 1).when(~usual, -1),
        "passes_check": F.when(F.col("certain"), 1),
        "listed_word": F.when(listed, 1),
        "unlisted_words": F.when(kind.isin("name", "address") & ~listed, -1),
        "impersonal_word": F.when(impersonal, -1),
        "personal_cue": F.when(announced, 1),
        "impersonal_cue": F.when(_contains_any(cues, word_lists.IMPERSONAL_CUES), -1),
    }
    traits = F.array(
        kind,
        F.when(F.length(value) > 24, "long"),
        F.when(F.col("before").rlike(r"[:=]\s*\z"), "labeled"),
        F.when(
            F.col("before").rlike(r"[\w/#]\z") | F.col("after").rlike(r"^[./]?\w"),
            "attached",
        ),
    )
    return described.select(
        *("row", "kind", "rank", "start", "end", "certain"),
        F.array_compact(traits).alias("traits"),
        *[votes[name].otherwise(0).alias(name) for name in LABELERS],
    )


def _passes_check(value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return _select_by_kind(
        {
            "email": F.lit(True),
            "ip": F.forall(
                F.split(value, r"\."), lambda part: part.try_cast("double") <= 255
            ),
            "card": F.when(
                F.length(digits).between(12, 19), _passes_luhn_check(digits)
            ).otherwise(False),
            "phone": F.length(digits).between(9, 15),
        }
    )


def _passes_luhn_check(digits: Column) -> Column:
    """From the right, every second digit counts as the digit sum of its double."""
    terms = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, at: F.when(at % 2 == 0, digit).otherwise(
            F.translate(digit, "0123456789", "0246813579")
        ),
    )
    return (
        F.aggregate(terms, F.lit(0), lambda total, term: total + term.try_cast("int"))
        % 10
        == 0
    )


def _select_by_kind(choices: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *[F.when(F.col("kind") == kind, then) for kind, then in choices.items()]
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def _contains_any(words: Column, listed: Sequence[str]) -> Column:
    return F.arrays_overlap(words, F.split(F.lit(" ".join(listed)), " "))
