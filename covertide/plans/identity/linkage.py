"""Fuzzy record linkage for employee rows with differing IDs and spellings.

Linkage uses match keys. A name alone is weak evidence, so each key combines a variant of the name
with a blocking key: the email address, or the employer (by EIN or email domain) plus the start
date. Rows that share a match key are linked, and links are transitive. Match keys replace pairwise
comparison, so cost stays linear in the row count even for a large employer or a shared mailbox.
People who share a mailbox are not merged because their names differ.

    same_id        same ID and given or family name, unless the ID is used with unrelated names
    same_name      same name in the same block, ignoring case, accents and word order
    same_email     same email address, if it only ever appears with one name
    similar_email  same name, emails one edit apart, and no conflicting employer or start date
    similar_name   names one edit or transposition apart in the same block; short names must
                   match on all blocking columns
    initial        an initial and family name that match only one given name in the block
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covertide.functions.identifiers import standard_ein
from covertide.functions.spelling import deletion_keys, fold_letters
from covertide.functions.text import empty_to_null
from covertide.functions.times import parse_utc, utc_date
from covertide.operators.joins import lookup_join, union_all
from covertide.plans.identity.people import with_cluster_id
from covertide.sources.tables import Tables
from covertide.storage.scratch import materialize

# Ordered from strongest to weakest.
MATCH_RULES = (
    "same_id",
    "same_name",
    "same_email",
    "similar_email",
    "similar_name",
    "initial",
)
# A match key is discarded if its rows have conflicting values in either of these columns.
_GUARD_COLUMNS = ("must_agree", "must_agree_too")

_EMAIL_PATTERN = r"(?s)\A(.*?)(?:@+| at )([a-z0-9.-]+)"


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)


def build_person_profiles(employees: DataFrame) -> DataFrame:
    """Extract each row's `given` and `family` name, email `address`, `ein` and `start_day`.

    A missing or abbreviated name is filled in from an email of the form `given.family@`. A
    single-word name has an empty family name.
    """
    normalized_email = fold_letters("email")
    reordered_name = F.regexp_replace(
        fold_letters("full_name"), r"(?s)\A([^,]*),(.*)", "$2 $1"
    )
    parsed = employees.select(
        "row_id",
        "person_id",
        _extract_words(F.translate(reordered_name, "'’", "")).alias("written"),
        empty_to_null(F.regexp_extract(normalized_email, _EMAIL_PATTERN, 1)).alias(
            "mailbox"
        ),
        empty_to_null(F.regexp_extract(normalized_email, _EMAIL_PATTERN, 2)).alias(
            "domain"
        ),
        standard_ein("company_ein").alias("ein"),
        utc_date(parse_utc("start_date")).cast("string").alias("start_day"),
    ).withColumn("mailed", _extract_words(F.col("mailbox")))

    def get_name_parts(words_col: str) -> tuple[Column, Column]:
        is_full_name = F.array_size(words_col) > 1
        return F.when(is_full_name, F.get(words_col, 0)), F.when(
            is_full_name, F.try_element_at(words_col, F.lit(-1))
        )

    given, family = get_name_parts("written")
    email_given, email_family = get_name_parts("mailed")
    is_abbreviated = (given == F.left(email_given, F.lit(1))) & (family == email_family)
    first_word = F.get("written", 0)
    given = F.coalesce(
        F.when(is_abbreviated, email_given), given, email_given, first_word
    )
    local_part = F.regexp_replace("mailbox", r"[^\p{L}0-9]+", "")
    return parsed.select(
        "row_id",
        "person_id",
        given.alias("given"),
        F.coalesce(family, email_family, F.when(first_word.isNotNull(), "")).alias(
            "family"
        ),
        F.concat(local_part, F.lit("@"), "domain").alias("address"),
        "domain",
        "ein",
        "start_day",
    )


def build_match_keys(profiles: DataFrame, min_name_length: int) -> DataFrame:
    """Build each row's match keys: a `rule`, a block hash (`setting`) and a value hash (`detail`)."""
    key_groups = [
        _build_id_keys(profiles),
        _build_name_keys(profiles, min_name_length),
        _build_email_keys(profiles),
    ]
    return union_all(keys for group in key_groups for keys in group)


def _build_id_keys(profiles: DataFrame) -> list[DataFrame]:
    trusted = _filter_trusted_ids(profiles)
    id_hash = _hash_or_null("person_id")
    return [
        _build_rule_keys(
            _explode_name_parts(trusted).filter("part != ''"),
            "same_id",
            id_hash,
            F.xxhash64("part"),
        ),
        _build_rule_keys(trusted, "same_id", id_hash, F.lit(0), "given"),
    ]


def _build_name_keys(profiles: DataFrame, min_name_length: int) -> list[DataFrame]:
    part = F.col("part")
    rest = F.col("rest")
    raw_block_key = F.col("place")
    blocking_columns = [
        ["address", "ein", "start_day"],
        ["address"],
        ["ein", "start_day"],
    ]
    raw_block_keys = [
        _concat_or_null(*columns, part)
        for columns in [*blocking_columns, ["domain", "start_day"]]
    ]
    blocked = _explode_name_parts(profiles).select(
        "*", F.posexplode(F.array(*raw_block_keys)).alias("number", "place")
    )
    allows_fuzzy_match = (F.length(part) + F.length(rest) >= min_name_length) | (
        F.col("number") == 0
    )
    blocked = blocked.select(
        "row_id",
        "rest",
        _hash_or_null(raw_block_key).alias("setting"),
        (part <= rest).alias("is_in_order"),
        allows_fuzzy_match.alias("is_telling"),
        ((part == F.col("family")) & (part != "")).alias("is_family"),
    )
    candidates = _filter_shared_blocks(blocked, "rest")
    is_full_word = F.length(rest) > 1
    fuzzy_candidates = candidates.filter("is_contested AND is_telling").filter(
        is_full_word
    )
    family_name_candidates = candidates.filter("is_contested AND is_family")
    block_key = F.col("setting")
    initial_hash = F.xxhash64(rest.substr(1, 1))
    return [
        _build_rule_keys(
            candidates.filter("is_in_order"), "same_name", block_key, F.xxhash64(rest)
        ),
        _build_rule_keys(
            fuzzy_candidates, "similar_name", block_key, F.explode(deletion_keys(rest))
        ),
        _build_rule_keys(
            family_name_candidates,
            "initial",
            block_key,
            initial_hash,
            F.when(is_full_word, rest),
        ),
    ]


def _build_email_keys(profiles: DataFrame) -> list[DataFrame]:
    email = F.col("address")
    name = _concat_or_null(F.least("given", "family"), F.greatest("given", "family"))
    # Digits distinguish the emails of people with the same name, so they must match exactly.
    block_key = _hash_or_null(
        _concat_or_null(name, F.regexp_replace(email, "[^0-9]+", ""))
    )
    blocked = profiles.select(
        "row_id", "address", "ein", "start_day", block_key.alias("setting")
    )
    fuzzy_candidates = _filter_shared_blocks(blocked, "address").filter("is_contested")
    fuzzy_keys = F.explode(deletion_keys(email))
    return [
        _build_rule_keys(profiles, "same_email", _hash_or_null(email), F.lit(0), name),
        _build_rule_keys(
            fuzzy_candidates,
            "similar_email",
            F.col("setting"),
            fuzzy_keys,
            "ein",
            "start_day",
        ),
    ]


def _build_rule_keys(
    df: DataFrame,
    rule: str,
    block_key: Column,
    match_value: Column,
    *guards: Column | str
) -> DataFrame:
    return df.filter(block_key.isNotNull()).select(
        "row_id",
        F.lit(MATCH_RULES.index(rule)).alias("rule"),
        block_key.alias("setting"),
        match_value.alias("detail"),
        *[
            _hash_or_null(guard).alias(name)
            for guard, name in zip(guards, _GUARD_COLUMNS)
        ],
    )


def _hash_or_null(value: Column | str) -> Column:
    """Hash a value to 64 bits for compact equality comparisons, preserving nulls."""
    return F.when(F.isnotnull(value), F.xxhash64(value))


def _explode_name_parts(profiles: DataFrame) -> DataFrame:
    """Explode each name into both orderings of given and family name, as `part` and `rest`."""
    orderings = [
        F.struct(F.col(part).alias("part"), F.col(rest).alias("rest"))
        for part, rest in [("given", "family"), ("family", "given")]
    ]
    return profiles.select("*", F.inline(F.array(*orderings)))


def _concat_or_null(*parts: Column | str) -> Column:
    """Concatenate strings with a space after each; return null if any is null."""
    return F.concat(*[expr for part in parts for expr in (part, F.lit(" "))])


def _filter_shared_blocks(df: DataFrame, value_col: str) -> DataFrame:
    """Keep rows whose block (`setting`) has multiple rows, since singletons cannot be linked.

    `is_contested` flags blocks with more than one distinct value of `value_col`. Fuzzy matching
    generates many keys per row, and only those blocks need them.
    """
    value_hash = F.xxhash64(value_col)
    block_stats = df.groupBy("setting").agg(
        F.count("*").alias("rows"),
        (F.min(value_hash) != F.max(value_hash)).alias("is_contested"),
    )
    shared_blocks = block_stats.filter(F.col("rows") > 1).drop("rows")
    return materialize(
        lookup_join(df.dropna(subset="setting"), shared_blocks, ["setting"], "inner")
    )


def _filter_trusted_ids(profiles: DataFrame) -> DataFrame:
    """Keep rows for IDs whose names all share at least one initial.

    A person keeps an initial after a marriage or a typo, whereas the names under a placeholder ID
    assigned to many people have none in common.
    """

    def encode_initial(name_col: str) -> Column:
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.ascii(name_col) % 64
        )
        return F.when(F.col(name_col) == "", 0).otherwise(bit)

    common_initials = F.bit_and(
        encode_initial("given").bitwiseOR(encode_initial("family"))
    ).alias("common")
    placeholder_ids = (
        profiles.groupBy("person_id").agg(common_initials).filter(F.col("common") == 0)
    )
    return lookup_join(profiles, placeholder_ids, ["person_id"], "left_anti")


def link_people(employees: DataFrame, min_name_length: int = 8) -> DataFrame:
    """Return one row per input row with its resolved person and match rule.

    `person_key` is the person's lowest `row_id`; `person_rows` and `person_ids` count their rows
    and distinct IDs. `matched_by` is the strongest rule linking the row to another, or null.
    In names shorter than `min_name_length`, one letter often distinguishes two people, so a fuzzy
    match is accepted only if email address, employer and start date all agree.
    """
    profiles = materialize(build_person_profiles(employees))
    match_keys = materialize(build_match_keys(profiles, min_name_length))
    key_columns = ["rule", "setting", "detail"]
    shared_keys = (
        match_keys.groupBy(*key_columns)
        .agg(
            F.min("row_id").alias("anchor"),
            F.max("row_id").alias("largest"),
            F.least(*[F.equal_null(F.min(x), F.max(x)) for x in _GUARD_COLUMNS]).alias(
                "agrees"
            ),
        )
        .filter((F.col("anchor") != F.col("largest")) & F.col("agrees"))
    )
    edges = materialize(
        lookup_join(match_keys, shared_keys, key_columns, "inner").select(
            "row_id", "anchor", "rule"
        )
    )
    strongest_rules = edges.groupBy("row_id").agg(
        F.get(F.lit(list(MATCH_RULES)), F.min("rule")).alias("matched_by")
    )
    clustered = with_cluster_id(profiles, edges.drop("rule")).select(
        "row_id", "person_id", F.col("cluster_id").alias("person_key")
    )
    cluster_counts = clustered.groupBy("person_key").agg(
        F.count("*").alias("person_rows"),
        F.count_distinct("person_id").alias("person_ids"),
    )
    return lookup_join(clustered, cluster_counts, ["person_key"], "inner").join(
        strongest_rules, "row_id", "left"
    )


def employee_fuzzy_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link employee rows that likely refer to one person despite differing IDs and spellings."""
    return link_people(Tables(spark, data_dir).employees)
