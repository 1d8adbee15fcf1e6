"""PII pseudonymization with keyed surrogates, using only DataFrame operations.

Across the whole corpus, each entity maps to one surrogate regardless of formatting, no two entities share a surrogate,
and no surrogate collides with a real address, number or credential in the corpus.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    every,
    explode,
    length,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    to_json,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from stockloom.llm import entities
from stockloom.llm.steps import store
from stockloom.llm.surrogates import substitute_initial, match_formatting, surrogate
from stockloom.operators.joins import join_dimensions

# The attempt numbers tried for each unassigned entity in each pass.
ATTEMPT_RANGES = (range(1), range(1, 33), range(33, 200), range(200, 2000))

# A word is inferred to be a given name if its count after a title exceeds this fraction of the phrases it starts.
MIN_TITLED_SHARE = 0.002


class FormatExhaustedError(RuntimeError):
    """Raised when the corpus has so many values of one format that no unique surrogates of that format are left."""


def pseudonymize(
    documents: DataFrame, secret: str, count_column: str | None = None
) -> DataFrame:
    """Replace every detected entity in ``text`` with a surrogate, leaving all other columns unchanged.

    Surrogates are deterministic for a given corpus and ``secret``. The secret appears in the query plan, so treat the
    event logs as equally sensitive. If set, ``count_column`` receives the number of replacements, overwriting any
    existing column of that name. Each word of a name counts as one replacement.

    Only ``text`` is scanned, without truncation, so ids may be null or duplicated. Null texts and texts with no PII
    candidates pass through unchanged and are not shuffled. The row count is preserved, identical texts stay identical,
    and empty input gives empty output.
    """
    text = col("row.text")
    rows = documents.select(struct("*").alias("row"))
    scan_columns = {
        "is_certain": text.rlike(entities.UNAMBIGUOUS_MENTION),
        "clues": entities.clues(text),
    }
    scanned = store(rows.withColumns(scan_columns))
    may_contain_pii = coalesce(col("is_certain") | (size("clues") > 0), lit(False))
    flagged = scanned.where(may_contain_pii).withColumns(
        {"fingerprint": unhex(sha2(text, 256)), "spread": xxhash64(to_json("row"))}
    )
    candidates = store(
        flagged.select("fingerprint", explode("clues").alias("clue")).distinct()
    )
    given_names = infer_given_names(candidates)
    literal_lookup = {"fingerprint": _validated_literals(candidates, given_names)}
    flagged = store(
        join_dimensions(
            flagged.drop(*scan_columns), optional=literal_lookup, spread_by="spread"
        )
    )

    pattern = entities.mention_pattern(col("literals"))
    exploded_mentions = posexplode(regexp_extract_all(text, pattern, 0)).alias(
        "position", "mention"
    )
    mentions = store(flagged.select("fingerprint", exploded_mentions).distinct())
    replaced = join_dimensions(
        mentions,
        required={"mention": build_replacements(mentions, given_names, secret)},
        spread_by="fingerprint",
    )
    sorted_replacements = sort_array(collect_list(struct("position", "replacement")))[
        "replacement"
    ].alias("inserts")
    replacement_lookup = {
        "fingerprint": store(replaced.groupBy("fingerprint").agg(sorted_replacements))
    }

    segments = zip_with(
        split(text, pattern),
        "inserts",
        lambda prefix, replacement: concat_ws("", prefix, replacement),
    )
    new_text = when(col("inserts").isNull(), text).otherwise(array_join(segments, ""))
    num_replacements = (
        coalesce(array_size("inserts"), lit(0)).cast("long").alias("changes")
    )
    joined = join_dimensions(flagged, optional=replacement_lookup, spread_by="spread")
    result = joined.select(
        col("row").withField("text", new_text).alias("row"), num_replacements
    ).union(scanned.where(~may_contain_pii).select("row", lit(0)))
    row = (
        col("row").withField(count_column, col("changes"))
        if count_column
        else col("row")
    )
    return result.select(row.alias("row")).select("row.*")


def infer_given_names(candidates: DataFrame) -> DataFrame:
    """Return each given name in the candidate phrases as a lowercase ``word``, with its ``gender``.

    The built-in names are extended from the corpus: 'Mrs. Priya Sharma' in one document marks 'Priya' as a female name
    in all of them. Gender is inferred by majority vote over titles, and is ``unknown`` on a tie or if none is gendered.
    """
    candidate, word = col("clue"), col("word")
    first_word = entities.first_word(candidate)
    name_after_title = entities.given_name_after_title(candidate)
    vote = when(first_word.isin(entities.TITLES["female"]), 1).when(
        first_word.isin(entities.TITLES["male"]), -1
    )
    words = candidates.where(~entities.contains_digit(candidate)).select(
        candidate, posexplode(split(candidate, " ")).alias("at", "word")
    )
    follows_title = (col("at") == 1) & name_after_title.isNotNull()
    word_stats = words.groupBy(lower(word).alias("word")).agg(
        count_if(follows_title).alias("titled"),
        count_if(col("at") == 0).alias("begun"),
        F.sum(when(follows_title, vote)).alias("votes"),
    )
    inferred_gender = (
        when(col("votes") > 0, "female")
        .when(col("votes") < 0, "male")
        .otherwise("unknown")
    )
    known_genders = [
        when(word.isin(*map(str.lower, names)), gender)
        for (_, gender), names in entities.GIVEN_NAMES.items()
    ]
    gender = coalesce(
        *known_genders,
        when(col("titled") > MIN_TITLED_SHARE * col("begun"), inferred_gender),
    )
    return store(word_stats.select(word, gender.alias("gender")).dropna())


def build_replacements(
    mentions: DataFrame, given_names: DataFrame, secret: str
) -> DataFrame:
    """Return the ``replacement`` for each distinct ``mention``. ``given_names`` separates given names from surnames."""
    kind, value = col("kind"), col("value")
    classified = (
        mentions.select("mention")
        .distinct()
        .withColumn("about", entities.classify_mentions(col("mention")))
    )
    parsed = classified.select("mention", "about.*").withColumn(
        "value", substr("mention", length("label") + 1)
    )
    parsed = store(parsed.withColumn("entity", entities.normalize_entity(kind, value)))
    with_gender = parsed.join(
        given_names.withColumnRenamed("word", "entity"), "entity", "left"
    )
    given_name_kind = when(kind == "surname", concat("gender", lit("_given_name")))
    variants = store(with_gender.withColumn("kind", coalesce(given_name_kind, kind)))

    assigned = assign_surrogates(
        variants.where(kind != "initial").select("kind", "entity").distinct(), secret
    )
    surrogate_initial = when(kind == "initial", substitute_initial(value, secret))
    formatted = concat(
        "label",
        surrogate_initial.otherwise(match_formatting(kind, col("surrogate"), value)),
    )
    joined = variants.join(assigned, ["kind", "entity"], "left")
    return store(
        joined.select("mention", coalesce(formatted, "mention").alias("replacement"))
    )


def assign_surrogates(originals: DataFrame, secret: str) -> DataFrame:
    """Assign a unique, format-preserving ``surrogate`` to each distinct ``kind`` and ``entity``.

    Candidates are derived from the secret. A candidate is rejected if it is a real value, equals the entity itself or
    is already assigned. On a collision the lowest attempt number wins, and unassigned entities are retried. A name may
    map to another name in the corpus, since there are few given names and none identifies a person on its own.
    """
    reserved = originals.where(~col("kind").endswith("name")).select(
        col("entity").alias("surrogate")
    )
    candidate = surrogate(col("kind"), col("entity"), col("attempt"), secret).alias(
        "surrogate"
    )
    unassigned, assigned, remaining = originals, None, originals.count()
    for attempt_range in ATTEMPT_RANGES:
        attempts = unassigned.withColumn(
            "attempt", explode(sequence(lit(attempt_range[0]), lit(attempt_range[-1])))
        )
        newly_assigned = store(
            attempts.select(
                candidate, struct("attempt", "kind", "entity").alias("claim")
            )
            .unionByName(reserved, allowMissingColumns=True)
            .groupBy("surrogate")
            .agg(
                F.min("claim").alias("claim"),
                every(col("claim").isNotNull()).alias("is_free"),
            )
            .where(col("is_free") & (col("surrogate") != col("claim.entity")))
            .groupBy("claim.kind", "claim.entity")
            .agg(min_by("surrogate", "claim.attempt").alias("surrogate"))
        )
        assigned = (
            newly_assigned if assigned is None else assigned.union(newly_assigned)
        )
        remaining -= newly_assigned.count()
        if not remaining:
            return assigned
        unassigned = originals.join(assigned, ["kind", "entity"], "left_anti")
        reserved = reserved.union(newly_assigned.select("surrogate"))
    kinds = ", ".join(
        sorted(kind for (kind,) in unassigned.select("kind").distinct().collect())
    )
    raise FormatExhaustedError(
        f"No unused surrogate of the same format is left for {remaining} values of: {kinds}."
    )


def _validated_literals(candidates: DataFrame, given_names: DataFrame) -> DataFrame:
    """Collect ``literals`` per ``fingerprint`` from numbers and from phrases that start with a title or given name."""
    candidate = col("clue")
    first_word = entities.first_word(candidate)
    with_gender = join_dimensions(
        candidates.withColumn("word", lower(first_word)),
        optional={"word": given_names},
        spread_by="fingerprint",
    )
    validated = with_gender.where(
        entities.contains_digit(candidate)
        | first_word.isin(entities.ALL_TITLES)
        | col("gender").isNotNull()
    )
    literals = validated.select(
        "fingerprint", explode(entities.literals(candidate)).alias("literal")
    )
    # Sort in descending order so that a compound name is matched before its prefix.
    return store(
        literals.groupBy("fingerprint").agg(
            sort_array(collect_set("literal"), asc=False).alias("literals")
        )
    )
