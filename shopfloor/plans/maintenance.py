"""Holiday and city population maintenance as batch jobs over the form log.

The site changed one row per form submission. Here a whole log of
submissions is validated at once: each request gets the first rule it
breaks as ``reason`` (null when valid), the accepted ones are merged into a
new table, and the rejected ones come back as data.

Scale: the same date or city may be submitted very many times, so the
merges never gather a key's requests into one task. The winner per key is
found with a partially aggregated ``min_by``/``max_by``, and rejected
duplicates are found by an anti join on the unique ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.checks import is_blank, is_digits, parse_form_date

HOLIDAY_FORM = "holiday"
POPULATION_FORM = "population"
# Longest holiday name the holiday table accepts (characters).
MAX_HOLIDAY_NAME = 50
# Most digits a population may have.
MAX_POPULATION_DIGITS = 9


def change_request_batches(change_requests: DataFrame) -> DataFrame:
    """The holiday and population forms of the log, tagged with their batch; others dropped."""
    forms = change_requests.where(F.col("form").isin(HOLIDAY_FORM, POPULATION_FORM))
    return forms.select(
        F.col("form").alias("batch"), "seq", "date", "name", "city", "state", "population"
    )


def validate_holidays(change_requests: DataFrame) -> DataFrame:
    """Each holiday form with its parsed date and the first rule it breaks.

    Rules, in order: missing_field (date or name null or empty),
    name_too_long (over 50 characters), invalid_date (not a real
    year-month-day date with a four-digit year).
    """
    forms = change_requests.where(F.col("form") == F.lit(HOLIDAY_FORM))
    parsed = parse_form_date(F.col("date"))
    reason = (
        F.when(is_blank(F.col("date")) | is_blank(F.col("name")), F.lit("missing_field"))
        .when(F.length("name") > MAX_HOLIDAY_NAME, F.lit("name_too_long"))
        .when(parsed.isNull(), F.lit("invalid_date"))
    )
    return forms.select(
        "seq",
        "date",
        "name",
        F.when(reason.isNull(), parsed).alias("parsed_date"),
        reason.alias("reason"),
    )


def add_holidays(holiday: DataFrame, change_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge valid holiday forms into the holiday table, one holiday per date.

    A valid request is rejected as duplicate_date when its date is already
    stored or taken by a valid request of smaller seq. Returns the new table
    (existing rows unchanged plus the inserted ones) and the rejected
    requests with their reason. Applying the same requests to the new table
    changes nothing.
    """
    checked = validate_holidays(change_requests)
    valid = checked.where(F.col("reason").isNull())
    stored_dates = holiday.select(F.col("time_stamp").alias("parsed_date"))
    candidates = valid.join(stored_dates, "parsed_date", "left_anti")
    winners = candidates.groupBy("parsed_date").agg(
        F.min_by(F.struct("seq", "name"), F.col("seq")).alias("w")
    ).select("parsed_date", F.col("w.seq").alias("seq"), F.col("w.name").alias("name"))
    inserted = winners.select(F.col("parsed_date").alias("time_stamp"), F.col("name").alias("holiday_name"))
    new_table = holiday.select("time_stamp", "holiday_name").unionByName(inserted)
    invalid = checked.where(F.col("reason").isNotNull()).select("seq", "reason")
    duplicates = valid.join(winners.select("seq"), "seq", "left_anti").select(
        "seq", F.lit("duplicate_date").alias("reason")
    )
    return new_table, invalid.unionByName(duplicates)


def validate_population_changes(change_requests: DataFrame, city: DataFrame) -> DataFrame:
    """Each population form with its new value and the first rule it breaks.

    Rules, in order: missing_field, not_an_integer (only ASCII digits pass),
    unknown_city (no exact city and state match), too_many_digits (over 9
    characters, leading zeros included).
    """
    forms = change_requests.where(F.col("form") == F.lit(POPULATION_FORM))
    # (city_name, state) is unique in the city table, so the left join keeps one row per form.
    keys = city.select(F.col("city_name").alias("city"), F.col("state"), F.lit(True).alias("_known"))
    joined = forms.join(keys, ["city", "state"], "left")
    text = F.col("population")
    reason = (
        F.when(is_blank(F.col("city")) | is_blank(F.col("state")) | is_blank(text), F.lit("missing_field"))
        .when(~is_digits(text), F.lit("not_an_integer"))
        .when(F.col("_known").isNull(), F.lit("unknown_city"))
        .when(F.length(text) > MAX_POPULATION_DIGITS, F.lit("too_many_digits"))
    )
    return joined.select(
        "seq",
        "city",
        "state",
        "population",
        F.when(reason.isNull(), text.cast("int")).alias("new_population"),
        reason.alias("reason"),
    )


def update_populations(city: DataFrame, change_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply valid population changes to the city table; the largest seq per city wins.

    No city is added or removed; a city without a valid change keeps its
    population, null included. Returns the new table and the rejected
    changes with their reason.
    """
    checked = validate_population_changes(change_requests, city)
    latest = (
        checked.where(F.col("reason").isNull())
        .groupBy(F.col("city").alias("city_name"), "state")
        .agg(F.max_by("new_population", "seq").alias("_new"), F.lit(True).alias("_changed"))
    )
    updated = city.join(latest, ["city_name", "state"], "left").select(
        "city_name",
        "state",
        F.when(F.col("_changed"), F.col("_new")).otherwise(F.col("population")).alias("population"),
    )
    rejected = checked.where(F.col("reason").isNotNull()).select("seq", "reason")
    return updated, rejected


def city_population_history(city: DataFrame, change_requests: DataFrame) -> DataFrame:
    """Every population a city has had, with the submissions that brought and replaced it.

    The valid changes apply one by one in order of seq. A change to the value
    that a city already has starts no new row. ``from_seq`` is null for the value
    stored in ``city`` and ``to_seq`` for the one that still holds, so the table
    as it stood after submission s is the rows with from_seq null or at most s
    and to_seq null or above s. A city's changes are sorted by one task, which holds one at a time.
    """
    changes = validate_population_changes(change_requests, city).where(F.col("reason").isNull())
    values = city.select("city_name", "state", "population", F.lit(None).cast("bigint").alias("from_seq")).unionByName(
        changes.select(F.col("city").alias("city_name"), "state", F.col("new_population").alias("population"), F.col("seq").cast("bigint").alias("from_seq"))
    )
    in_order = Window.partitionBy("city_name", "state").orderBy(F.col("from_seq").asc_nulls_first())
    changed = F.col("from_seq").isNull() | ~F.col("population").eqNullSafe(F.lag("population").over(in_order))
    stretches = values.withColumn("_changed", changed).where("_changed").drop("_changed")
    return stretches.withColumn("to_seq", F.lead("from_seq").over(in_order))


def rejected_form_requests(holiday: DataFrame, city: DataFrame, change_requests: DataFrame) -> DataFrame:
    """Every holiday or population submission that was not applied, with its form and reason."""
    _, holidays = add_holidays(holiday, change_requests)
    _, populations = update_populations(city, change_requests)
    return holidays.select("seq", F.lit(HOLIDAY_FORM).alias("form"), "reason").unionByName(
        populations.select("seq", F.lit(POPULATION_FORM).alias("form"), "reason")
    )
