"""Classify the free-text cancellation reasons entered by staff."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    btrim,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    left,
    length,
    levenshtein,
    lit,
    lower,
    map_from_arrays,
    max_by,
    md5,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    size,
    split,
    struct,
    translate,
    unhex,
    when,
)

from careledger.checkpoints import materialize
from careledger.functions.money import ticks_to_euros, ticks
from careledger.functions.values import to_boolean
from careledger.operators.skew import salted_join

# German word stems for each reason group, in lower case without umlauts.
REASON_STEMS = {
    "inpatient_stay": [
        "klinik",
        "krankenhaus",
        "reha",
        "kur",
        "operation",
        "stationar",
        "aufenthalt",
    ],
    "illness": [
        "krank",
        "erkalt",
        "fieber",
        "grippe",
        "infekt",
        "corona",
        "husten",
        "migrane",
        "unwohl",
        "schmerz",
    ],
    "family": [
        "kind",
        "tochter",
        "sohn",
        "mutter",
        "vater",
        "familie",
        "betreuung",
        "beerdigung",
        "trauerfall",
    ],
    "holiday": ["urlaub", "verreist", "ferien", "reise"],
    "no_show": [
        "vergessen",
        "erschienen",
        "verschlafen",
        "unentschuldigt",
        "verwechselt",
    ],
    "transport": [
        "stau",
        "auto",
        "bus",
        "bahn",
        "zug",
        "panne",
        "taxi",
        "fahrdienst",
        "glatteis",
        "streik",
    ],
    "work": ["arbeit", "schicht", "dienstreise", "beruflich", "schule", "prufung"],
    "practice": [
        "fortbildung",
        "vertretung",
        "therapeut",
        "mitarbeiter",
        "geschlossen",
        "doppelbuchung",
    ],
    "not_covered": [
        "kasse",
        "genehmigung",
        "kostenubernahme",
        "abgelehnt",
        "abgelaufen",
    ],
    "treatment_ended": ["beendet", "abgebrochen", "abbruch", "beschwerdefrei"],
}
NOT_GIVEN, OTHER = "not_given", "other"

# The default weight is 1. People and places weigh more, so an ill child or therapist is not classed as patient illness.
WORD_WEIGHTS = {"practice": 4, "family": 3, "inpatient_stay": 2}

# German prefixes and suffixes around a stem. Compound words are classified by their last component.
INFLECTION_PATTERN = (
    "(er|ge|ver)?{}(e|en|er|ern|es|em|n|s|t|et|ete|eten|in|innen|ung|ungen|heit|sein)?"
)
COMPOUND_PATTERN = ".+{}(e|en|n|s|ung)?"

# Minimum lengths for an abbreviation, a stem that ends a compound, and a stem eligible for fuzzy matching.
ABBREVIATION_LETTERS = 3
COMPOUND_LETTERS = 5
TYPO_LETTERS = 5


def cancellation_reason_groups(
    appointments: DataFrame, stems: Mapping[str, Sequence[str]] = REASON_STEMS
) -> DataFrame:
    """Aggregate cancellations, distinct reason texts and lost value per reason group, highest lost value first."""
    return (
        classify_reasons(appointments, stems)
        .groupBy("reason_group")
        .agg(
            F.sum("cancellations").alias("cancellations"),
            count("*").alias("wordings"),
            ticks_to_euros(F.sum("value")).alias("lost_value"),
        )
        .orderBy(desc("lost_value"), "reason_group")
    )


def classify_reasons(
    appointments: DataFrame, stems: Mapping[str, Sequence[str]] = REASON_STEMS
) -> DataFrame:
    """Return each distinct `reason` with its totals and the `reason_group` with the highest total word weight.

    Word order is ignored. Each distinct word is matched against the stems only once.
    """
    reasons = materialize(
        appointments.filter(to_boolean("ausgefallen"))
        .groupBy(coalesce("begruendung", lit("")).alias("reason"))
        .agg(count("*").alias("cancellations"), F.sum(ticks("brutto")).alias("value"))
        .withColumns({"reason_id": unhex(md5("reason")), "words": _words("reason")})
    )
    words = reasons.select("reason_id", explode("words").alias("word"))
    vocabulary = materialize(
        words.select("word")
        .distinct()
        .withColumn("meaning", _classify_word("word", stems))
    ).dropna()
    weights = [
        when(col("meaning") == group, weight) for group, weight in WORD_WEIGHTS.items()
    ]
    top_groups = (
        salted_join(words, vocabulary, "word")
        .groupBy("reason_id", "meaning")
        .agg(F.sum(coalesce(*weights, lit(1))).alias("weight"))
        .groupBy("reason_id")
        .agg(max_by("meaning", struct("weight", "meaning")).alias("meaning"))
    )
    group = coalesce("meaning", when(size("words") == 0, NOT_GIVEN), lit(OTHER))
    return reasons.join(top_groups, "reason_id", "left").select(
        "reason", group.alias("reason_group"), "cancellations", "value"
    )


def _words(text_col: str) -> Column:
    """Tokenise into lower-case words, keeping trailing full stops and normalising umlaut spellings to base vowels."""
    normalised = translate(replace(lower(text_col), lit("ß"), lit("ss")), "äöü", "aou")
    normalised = regexp_replace(normalised, r"\p{M}|(?<=[ao]|(?<![aeq])u)e", "")
    return regexp_extract_all(normalised, lit(r"\p{L}+\.?"), 0)


def _classify_word(word_col: str, stems: Mapping[str, Sequence[str]]) -> Column:
    """Return a word's reason group, matching stems by inflection, compound suffix, abbreviation, then typo."""
    stem_groups = sorted(
        ((stem, group) for group, group_stems in stems.items() for stem in group_stems),
        key=lambda pair: -len(pair[0]),
    )
    stem_array, group_array = (
        split(lit(" ".join(texts)), " ") for texts in zip(*stem_groups, strict=True)
    )
    token = btrim(word_col, lit("."))

    def matches(pattern: str, stem: Column) -> Column:
        return token.contains(stem) & rlike(
            token, replace(lit(f"^{pattern}$"), lit("{}"), stem)
        )

    def is_inflection(stem: Column) -> Column:
        return matches(INFLECTION_PATTERN, stem)

    def is_compound(stem: Column) -> Column:
        return (length(stem) >= COMPOUND_LETTERS) & matches(COMPOUND_PATTERN, stem)

    def is_abbreviation(stem: Column) -> Column:
        return (
            col(word_col).endswith(".")
            & (length(token) >= ABBREVIATION_LETTERS)
            & stem.startswith(token)
        )

    def is_typo(stem: Column) -> Column:
        distance = levenshtein(token, stem)
        is_transposition = (distance == 2) & (
            array_sort(split(token, "")) == array_sort(split(stem, ""))
        )
        same_initial = token.startswith(left(stem, lit(1)))
        return (
            (length(stem) >= TYPO_LETTERS)
            & same_initial
            & ((distance == 1) | is_transposition)
        )

    best_stem = coalesce(
        *[
            get(F.filter(stem_array, predicate), 0)
            for predicate in (is_inflection, is_compound, is_abbreviation, is_typo)
        ]
    )
    return map_from_arrays(stem_array, group_array)[best_stem]
