"""Patient admission jobs over the daily ``admissions`` files.

Each ``file_date`` is one daily file.  The medallion flow lands files into a
bronze table partitioned by file date (each file once, also after restarts),
keeps a silver copy as stored, and refreshes gold statistics from silver.
Statistics are single grouped aggregates; distinct counts are planned as
two-level aggregates, so the one diagnosis code holding a tenth of the rows
is pre-aggregated map-side rather than gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.text import ends_with_ignore_case
from millrace.operators.distinct_counts import load_distinct_counts
from millrace.operators.quality import failed_rules, profile_nulls
from millrace.operators.relational import numbered_top
from millrace.session import job_folder
from millrace.sources.files import append_with_new_columns, ingest_new_partitions
from millrace.sources.tables import read_table

ADMISSION_COLUMNS = ["patient_id", "name", "age", "gender", "address", "contact_number",
                     "admission_date", "diagnosis_code", "diagnosis_description", "file_date"]

# completeness rules of an admission record, in reporting order
ADMISSION_RULES = ["name", "age", "gender", "address", "contact_number", "admission_date", "diagnosis_code"]


def _admissions(spark, base) -> DataFrame:
    return read_table(spark, base, "admissions")


def medallion_tables(spark: SparkSession, base: str, warehouse: str | None = None) -> dict[str, DataFrame]:
    """Run the patient medallion flow and return its tables.

    Bronze: every admission row, each daily file ingested once.  Silver: the
    bronze rows with the description as stored.  Gold: statistics per
    diagnosis description and per gender, rewritten after each load.
    """
    root = warehouse or job_folder(spark, "patients")
    bronze = ingest_new_partitions(_admissions(spark, base), f"{root}/bronze", "file_date")
    bronze.select(*ADMISSION_COLUMNS).write.mode("overwrite").parquet(f"{root}/silver")
    silver = spark.read.parquet(f"{root}/silver")
    by_diagnosis = silver.groupBy("diagnosis_description").agg(
        F.count(F.lit(1)).alias("patient_count"),
        F.avg("age").alias("avg_age"),
        F.count_distinct("gender").alias("unique_gender_count"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
    )
    by_gender = silver.groupBy("gender").agg(
        F.count(F.lit(1)).alias("patient_count"),
        F.avg("age").alias("avg_age"),
        F.count_distinct("diagnosis_description").alias("unique_diagnosis_count"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
    )
    by_diagnosis.write.mode("overwrite").parquet(f"{root}/gold_by_diagnosis")
    by_gender.write.mode("overwrite").parquet(f"{root}/gold_by_gender")
    return {
        "bronze": bronze,
        "silver": silver,
        "gold_by_diagnosis": spark.read.parquet(f"{root}/gold_by_diagnosis"),
        "gold_by_gender": spark.read.parquet(f"{root}/gold_by_gender"),
    }


def patient_stats_by_diagnosis(spark: SparkSession, base: str) -> DataFrame:
    """Gold statistics per diagnosis description from the medallion flow."""
    return medallion_tables(spark, base)["gold_by_diagnosis"]


PATIENT_STATS_BY_DIAGNOSIS_SQL = """
SELECT diagnosis_description, CAST(COUNT(*) AS BIGINT) AS patient_count, AVG(age) AS avg_age,
       CAST(COUNT(DISTINCT gender) AS BIGINT) AS unique_gender_count, MIN(age) AS min_age, MAX(age) AS max_age
FROM admissions GROUP BY diagnosis_description
"""


def patient_stats_by_gender(spark: SparkSession, base: str) -> DataFrame:
    """Gold statistics per gender value from the medallion flow."""
    return medallion_tables(spark, base)["gold_by_gender"]


PATIENT_STATS_BY_GENDER_SQL = """
SELECT gender, CAST(COUNT(*) AS BIGINT) AS patient_count, AVG(age) AS avg_age,
       CAST(COUNT(DISTINCT diagnosis_description) AS BIGINT) AS unique_diagnosis_count,
       MIN(age) AS min_age, MAX(age) AS max_age
FROM admissions GROUP BY gender
"""


def diagnosis_gender_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Male and female admission counts and their ratio per diagnosis."""
    a = _admissions(spark, base).select("diagnosis_code", "diagnosis_description", "gender")
    out = a.groupBy("diagnosis_code", "diagnosis_description").agg(
        F.count_if(F.col("gender") == "M").alias("males"),
        F.count_if(F.col("gender") == "F").alias("females"))
    return out.withColumn("gender_ratio", F.try_divide(F.col("males").cast("double"),
                                                       F.when(F.col("females") != 0, F.col("females"))))


DIAGNOSIS_GENDER_RATIO_SQL = """
SELECT diagnosis_code, diagnosis_description,
       CAST(COUNT(*) FILTER (WHERE gender = 'M') AS BIGINT) AS males,
       CAST(COUNT(*) FILTER (WHERE gender = 'F') AS BIGINT) AS females,
       CASE WHEN COUNT(*) FILTER (WHERE gender = 'F') = 0 THEN NULL
            ELSE COUNT(*) FILTER (WHERE gender = 'M') * 1.0 / COUNT(*) FILTER (WHERE gender = 'F') END
         AS gender_ratio
FROM admissions GROUP BY 1, 2
"""


def top_three_diagnoses(spark: SparkSession, base: str) -> DataFrame:
    """The three most frequent (code, description) pairs, ranked 1-3."""
    counts = _admissions(spark, base).groupBy("diagnosis_code", "diagnosis_description").agg(
        F.count(F.lit(1)).alias("admission_count"))
    order = [F.desc("admission_count"), F.asc_nulls_last("diagnosis_code"),
             F.asc_nulls_last("diagnosis_description")]
    return numbered_top(counts, order, 3).select(
        F.col("rank").cast("int"), "diagnosis_code", "diagnosis_description", "admission_count")


TOP_THREE_DIAGNOSES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, diagnosis_code ASC NULLS LAST,
                               diagnosis_description ASC NULLS LAST) AS INTEGER) AS rank,
       diagnosis_code, diagnosis_description, CAST(COUNT(*) AS BIGINT) AS admission_count
FROM admissions GROUP BY 2, 3
ORDER BY admission_count DESC, diagnosis_code ASC NULLS LAST, diagnosis_description ASC NULLS LAST LIMIT 3
"""


def age_category(age) -> F.Column:
    """Age band with accurate labels; NULL under 30 or when unknown."""
    return (F.when(age >= 60, "60+").when(age >= 50, "50-59").when(age >= 40, "40-49")
            .when(age >= 30, "30-39"))


def age_band_counts(spark: SparkSession, base: str) -> DataFrame:
    """Admissions per diagnosis and age band, with a code_band label."""
    a = _admissions(spark, base).select("diagnosis_code", "diagnosis_description",
                                        age_category(F.col("age")).alias("age_category"))
    out = a.groupBy("diagnosis_code", "diagnosis_description", "age_category").agg(
        F.count(F.lit(1)).alias("patient_count"))
    return out.withColumn("code_age_category", F.concat("diagnosis_code", F.lit("_"), "age_category"))


AGE_BAND_COUNTS_SQL = """
SELECT diagnosis_code, diagnosis_description, age_category, CAST(COUNT(*) AS BIGINT) AS patient_count,
       diagnosis_code || '_' || age_category AS code_age_category
FROM (SELECT diagnosis_code, diagnosis_description,
             CASE WHEN age >= 60 THEN '60+' WHEN age >= 50 THEN '50-59' WHEN age >= 40 THEN '40-49'
                  WHEN age >= 30 THEN '30-39' END AS age_category FROM admissions) a
GROUP BY 1, 2, 3
"""


def senior_flags(spark: SparkSession, base: str) -> DataFrame:
    """'Y' for admissions at age 60 or above, else 'N' (unknown age is 'N')."""
    a = _admissions(spark, base).select("patient_id", "age")
    return a.withColumn("senior_citizen_flag", F.when(F.col("age") >= 60, "Y").otherwise("N"))


SENIOR_FLAGS_SQL = """
SELECT patient_id, age, CASE WHEN age >= 60 THEN 'Y' ELSE 'N' END AS senior_citizen_flag FROM admissions
"""


def cancer_admissions(spark: SparkSession, base: str, clinical_table: str | None = None) -> DataFrame:
    """Admissions whose description ends in 'cancer' in any case, written to
    the clinical table, which is returned.  A rerun replaces it."""
    table = clinical_table or f"{job_folder(spark, 'clinical')}/cancer"
    a = _admissions(spark, base)
    a.filter(ends_with_ignore_case("diagnosis_description", "cancer")).write.mode("overwrite").parquet(table)
    return spark.read.schema(a.schema).parquet(table)


CANCER_ADMISSIONS_SQL = """
SELECT * FROM admissions WHERE lower(diagnosis_description) LIKE '%cancer'
"""


def admission_quality_split(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Valid admission rows go to the clean table, rejects to quarantine with
    the completeness rules they fail; returns one verdict row per input row."""
    root = warehouse or job_folder(spark, "admission_quality")
    a = _admissions(spark, base)
    rules = [(c, F.col(c).isNotNull()) for c in ADMISSION_RULES]
    tagged = a.withColumn("failed_rules", failed_rules(rules)).withColumn(
        "is_valid", F.size("failed_rules") == 0)
    (tagged.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("is_valid").parquet(f"{root}/split"))
    split = spark.read.parquet(f"{root}/split")
    return split.select("patient_id", "file_date", F.col("is_valid").cast("boolean"), "failed_rules")


def admission_clean_and_quarantine(spark: SparkSession, split_root: str) -> tuple[DataFrame, DataFrame]:
    """The clean table and the quarantine table written by the quality split."""
    split = spark.read.parquet(f"{split_root}/split").withColumn("is_valid", F.col("is_valid").cast("boolean"))
    return (split.filter("is_valid").drop("failed_rules", "is_valid"),
            split.filter("NOT is_valid").drop("is_valid"))


ADMISSION_QUALITY_SPLIT_SQL = """
SELECT patient_id, file_date, len(r) = 0 AS is_valid, r AS failed_rules FROM (
  SELECT patient_id, file_date, list_filter([
    CASE WHEN name IS NULL THEN 'name' END, CASE WHEN age IS NULL THEN 'age' END,
    CASE WHEN gender IS NULL THEN 'gender' END, CASE WHEN address IS NULL THEN 'address' END,
    CASE WHEN contact_number IS NULL THEN 'contact_number' END,
    CASE WHEN admission_date IS NULL THEN 'admission_date' END,
    CASE WHEN diagnosis_code IS NULL THEN 'diagnosis_code' END], lambda x: x IS NOT NULL) AS r
  FROM admissions) t
"""


def admission_null_profile(spark: SparkSession, base: str) -> DataFrame:
    """NULL count of every admissions column (one aggregate pass)."""
    return profile_nulls(_admissions(spark, base))


ADMISSION_NULL_PROFILE_SQL = """
SELECT column_name, CAST(null_count AS BIGINT) AS null_count FROM (
  UNPIVOT (SELECT COUNT(*) - COUNT(patient_id) AS patient_id, COUNT(*) - COUNT(name) AS name,
                  COUNT(*) - COUNT(age) AS age, COUNT(*) - COUNT(gender) AS gender,
                  COUNT(*) - COUNT(address) AS address, COUNT(*) - COUNT(contact_number) AS contact_number,
                  COUNT(*) - COUNT(admission_date) AS admission_date,
                  COUNT(*) - COUNT(diagnosis_code) AS diagnosis_code,
                  COUNT(*) - COUNT(diagnosis_description) AS diagnosis_description,
                  COUNT(*) - COUNT(file_date) AS file_date FROM admissions)
  ON COLUMNS(*) INTO NAME column_name VALUE null_count)
"""


def readmission_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Per patient and admission date, the previous admission and the days since."""
    visits = _admissions(spark, base).select("patient_id", "admission_date") \
        .filter(F.col("admission_date").isNotNull()).distinct()
    w = Window.partitionBy("patient_id").orderBy("admission_date")
    prev = F.lag("admission_date").over(w)
    return visits.withColumn("previous_admission_date", prev).withColumn(
        "days_since_previous", F.datediff("admission_date", "previous_admission_date"))


READMISSION_INTERVALS_SQL = """
SELECT patient_id, admission_date, prev AS previous_admission_date,
       CAST(admission_date - prev AS INTEGER) AS days_since_previous
FROM (SELECT patient_id, admission_date,
             LAG(admission_date) OVER (PARTITION BY patient_id ORDER BY admission_date) AS prev
      FROM (SELECT DISTINCT patient_id, admission_date FROM admissions WHERE admission_date IS NOT NULL) d) t
"""


WIDER_BATCH_START = "2024-07-01"


def admissions_wider_batch_append(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Append a daily batch that carries a new column (contact number) to a
    table stored without it: existing files stay as written and readers merge
    the schemas by name."""
    path = table or f"{job_folder(spark, 'admissions_table')}/admissions"
    a = _admissions(spark, base)
    start = F.lit(WIDER_BATCH_START).cast("date")
    a.filter(F.col("file_date") < start).drop("contact_number").write.mode("overwrite").parquet(path)
    merged = append_with_new_columns(a.filter(F.col("file_date") >= start), path)
    return merged.select("patient_id", "name", "age", "gender", "address", "admission_date", "diagnosis_code",
                         "diagnosis_description", "file_date", "contact_number")


ADMISSIONS_WIDER_BATCH_APPEND_SQL = """
SELECT patient_id, name, age, gender, address, admission_date, diagnosis_code, diagnosis_description, file_date,
       CASE WHEN file_date >= DATE '2024-07-01' THEN contact_number END AS contact_number
FROM admissions
"""


def diagnosis_patient_growth(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Distinct patients per diagnosis code in each daily file, new ones among them, and all so far.

    A run adds the files that the stored counts lack.
    """
    counts = load_distinct_counts(_admissions(spark, base), warehouse or job_folder(spark, "patient_growth"), "file_date",
                                  "diagnosis_code", "patient_id")
    return counts.select("file_date", "diagnosis_code", F.col("in_file").alias("patients_in_file"),
                         F.col("new").alias("new_patients"), F.col("so_far").alias("patients_so_far"))


DIAGNOSIS_PATIENT_GROWTH_SQL = """
WITH p AS (SELECT DISTINCT file_date, diagnosis_code, patient_id FROM admissions WHERE diagnosis_code IS NOT NULL),
f AS (SELECT *, file_date = MIN(file_date) OVER (PARTITION BY diagnosis_code, patient_id) AS is_new FROM p),
c AS (SELECT file_date, diagnosis_code, COUNT(*) AS patients_in_file, COUNT(*) FILTER (WHERE is_new) AS new_patients
      FROM f GROUP BY ALL)
SELECT *, CAST(SUM(new_patients) OVER (PARTITION BY diagnosis_code ORDER BY file_date) AS BIGINT) AS patients_so_far FROM c
"""
