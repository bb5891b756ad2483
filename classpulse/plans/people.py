"""Reports that follow people by name: reported exits, families with debts, and
won deals whose students stay.

Names are compared by ``person_key``, which ignores case, accents and outer
blanks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.functions import constants as K
from classpulse.functions.numbers import count_when
from classpulse.functions.text import non_blank, person_key
from classpulse.operators.components import components
from classpulse.operators.snapshots import latest_per_branch, latest_per_key
from classpulse.plans.milestones import branch_name
from classpulse.session import fresh_work_path
from classpulse.sources.tables import Tables

START, END = "2026-02-01", "2026-06-30"
EXIT_TYPES = ("Rescisão", "Trancamento", "Cancelamento")
PHONE_DIGITS = 8


def named_students(students: DataFrame) -> DataFrame:
    """(student_id, branch, last_seen, key): each student of a branch, with the
    key of the latest name that gives one, else null."""
    rows = students.select("date", "student_id", "branch", person_key("name").alias("key"))
    return rows.groupBy("student_id", "branch").agg(
        F.max("date").alias("last_seen"), F.max(F.when(non_blank("key"), F.struct("date", "key")))["key"].alias("key"))


def exit_reconciliation_of(students: DataFrame, exit_events: DataFrame, start=START, end=END) -> DataFrame:
    """Per branch and name: students gone from the snapshots beside the exits
    that the branch reported."""
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    seen = students.filter(F.col("date") <= last)
    day = seen.groupBy("branch").agg(F.max("date").alias("_day"))
    here = F.col("last_seen") == F.col("_day")
    away = ~here & (F.col("last_seen") >= first)
    people = named_students(seen).filter(F.col("key").isNotNull()).join(day, "branch").groupBy("branch", "key").agg(
        count_when(here).alias("enrolled"), count_when(away).alias("gone"), F.max(F.when(away, F.col("last_seen"))).alias("last_seen"))
    reports = exit_events.filter(F.col("tipo").isin(*EXIT_TYPES) & F.col("event_date").between(first, last)) \
        .select(branch_name(F.col("branch")).alias("branch"), person_key("student_name").alias("key"), "event_date") \
        .filter(non_blank("key")).groupBy("branch", "key").agg(F.max("event_date").alias("reported_on"))
    rows = people.join(reports, ["branch", "key"], "full").fillna(0, ["enrolled", "gone"]).filter("gone > 0 or reported_on is not null")
    finding = (F.when((F.col("gone") > 0) & F.col("reported_on").isNotNull(), F.lit("agrees")).when(F.col("gone") > 0, F.lit("not_reported"))
               .when(F.col("enrolled") > 0, F.lit("still_enrolled")).otherwise(F.lit("unknown")))
    return rows.select("branch", "key", "enrolled", "gone", "last_seen", "reported_on", finding.alias("finding"))


def exit_reconciliation(spark: SparkSession, root: str, start=START, end=END) -> DataFrame:
    """Students gone but never reported, and reported but still enrolled."""
    t = Tables(spark, root)
    return exit_reconciliation_of(t.students, t.exit_events, start, end)


def contact_families(contacts: DataFrame, work_path: str) -> DataFrame:
    """(branch, key, family) of every student in the contact list: contacts of
    one branch with the same student, guardian or phone are a family, also
    through others, named by its smallest student key.

    Each contact ties what it names to each other, so a phone that many share
    gives one tie per contact and never pairs of contacts.
    """
    digits = F.regexp_replace("phone", "[^0-9]", "")
    phone = F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS)))
    keyed = contacts.select("branch", person_key("student_name").alias("student"), person_key("responsible_name").alias("guardian"), phone.alias("phone"))

    def node(kind: str):
        return F.when(non_blank(kind), F.concat_ws("\t", F.col("branch"), F.lit(kind), F.col(kind)))

    nodes = F.array_compact(F.array(node("student"), node("guardian"), node("phone")))
    links = keyed.select(nodes.alias("nodes")).select(F.col("nodes")[0].alias("a"), F.explode(F.slice("nodes", 2, 2)).alias("b")) \
        .where("a != b").distinct()
    groups = components(contacts.sparkSession, links, work_path)
    students = keyed.filter(non_blank("student")).select("branch", F.col("student").alias("key"), node("student").alias("node")).distinct()
    placed = students.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = placed.groupBy("component").agg(F.min("key").alias("family"))
    return placed.join(names, "component").select("branch", "key", "family")


def family_debts_of(contacts: DataFrame, students: DataFrame, financials: DataFrame, work_path: str) -> DataFrame:
    """Per branch and family its debtors and what they owe on the branch's latest day.

    Debtors that the contact list lacks are a family per name, or by themselves
    without a name.
    """
    debts = latest_per_branch(financials.select("date", "branch", "student_id", "value", "maturity")).groupBy("branch", "student_id").agg(
        F.count("*").alias("open_installments"), F.sum("value").alias("total_value"), F.min("maturity").alias("oldest_maturity"))
    debtors = debts.join(named_students(students).select("student_id", "branch", "key"), ["student_id", "branch"], "left")
    found = debtors.join(contact_families(contacts, work_path), ["branch", "key"], "left")
    return found.withColumn("_named", F.col("key").isNotNull()).withColumn("family", F.coalesce("family", "key", "student_id")) \
        .groupBy("branch", "family", "_named").agg(
            F.count("*").alias("students"), F.sum("open_installments").alias("open_installments"),
            F.sum("total_value").alias("total_value"), F.min("oldest_maturity").alias("oldest_maturity")).drop("_named")


def family_debts(spark: SparkSession, root: str) -> DataFrame:
    """Overdue installments by family, so that each is called once."""
    t = Tables(spark, root)
    return family_debts_of(t.contacts, t.students, t.financials, fresh_work_path(spark, "families"))


def source_value_of(leads: DataFrame, students: DataFrame, financials: DataFrame) -> DataFrame:
    """Per lead source: won deals, and the students they became, by name.

    A name that several students share tells nothing of its deals. A student
    with several deals counts for the one created first.
    """
    label = F.lower(F.trim("source"))
    won = latest_per_key(leads.select("deal_id", "date", "status", "source", "created_at", "name"), ["deal_id"]) \
        .filter(F.col("status") == F.lit(K.WON)) \
        .select("deal_id", "created_at", F.when(label == "", F.lit("desconhecido")).otherwise(label).alias("source"), person_key("name").alias("key"))
    last = latest_per_key(students.select("student_id", "date", "branch", "name", "monthly_value"), ["student_id"]) \
        .withColumn("key", person_key("name")).filter(non_blank("key"))
    day = students.groupBy("branch").agg(F.max("date").alias("_day"))
    people = last.join(day, "branch").groupBy("key").agg(
        F.count("*").alias("_people"), F.first(F.struct("student_id", "monthly_value", (F.col("date") == F.col("_day")).alias("enrolled"))).alias("_s"))
    matched = won.join(people, "key", "left")
    deals = matched.groupBy("source").agg(F.count("*").alias("won_deals"), count_when(F.col("_people") > 1).alias("unclear_deals"))
    counted = matched.filter("_people = 1").groupBy("_s").agg(
        F.min_by("source", F.struct(F.col("created_at").isNull(), "created_at", "deal_id")).alias("source")).select("source", "_s.*")
    owed = latest_per_branch(financials.select("date", "branch", "student_id", "value")).groupBy("student_id").agg(F.sum("value").alias("owed"))
    value = counted.join(owed, "student_id", "left").groupBy("source").agg(
        F.count("*").alias("students"), count_when(F.col("enrolled")).alias("enrolled"),
        F.sum(F.when(F.col("enrolled"), F.col("monthly_value"))).alias("monthly_value"), F.sum("owed").alias("overdue_value"))
    return deals.join(value, "source", "left").fillna(0, ["students", "enrolled", "monthly_value", "overdue_value"])


def lead_source_value(spark: SparkSession, root: str) -> DataFrame:
    """Which lead sources bring students who stay, what they pay and what they owe."""
    t = Tables(spark, root)
    return source_value_of(t.leads, t.students, t.financials)


_KEY = "trim(upper(strip_accents({})))"
_BRANCH_SQL = """CASE branch WHEN 'HP' THEN 'Harbor Point' WHEN 'HC' THEN 'Hillcrest' WHEN 'RS' THEN 'Riverside'
  WHEN 'OT' THEN 'Old Town' WHEN 'LK' THEN 'Lakeside' ELSE branch END"""

EXIT_RECONCILIATION_SQL = f"""
WITH s AS (SELECT *, {_KEY.format('name')} AS key FROM students WHERE date <= DATE '2026-06-30'),
n AS (SELECT student_id, branch, max(date) AS seen, arg_max(key, date) FILTER (key <> '') AS key FROM s GROUP BY ALL),
p AS (SELECT n.*, seen = (SELECT max(date) FROM s WHERE s.branch = n.branch) AS here FROM n WHERE key IS NOT NULL),
r AS (SELECT {_BRANCH_SQL} AS branch, {_KEY.format('student_name')} AS key, event_date FROM exit_events
      WHERE tipo IN ('Rescisão', 'Trancamento', 'Cancelamento') AND event_date BETWEEN DATE '2026-02-01' AND DATE '2026-06-30'),
k AS (SELECT branch, key FROM p WHERE NOT here AND seen >= DATE '2026-02-01' UNION SELECT branch, key FROM r WHERE key <> ''),
f AS (SELECT k.*, (SELECT count(*) FROM p WHERE p.branch = k.branch AND p.key = k.key AND here) AS enrolled,
        (SELECT count(*) FROM p WHERE p.branch = k.branch AND p.key = k.key AND NOT here AND seen >= DATE '2026-02-01') AS gone,
        (SELECT max(seen) FROM p WHERE p.branch = k.branch AND p.key = k.key AND NOT here AND seen >= DATE '2026-02-01') AS last_seen,
        (SELECT max(event_date) FROM r WHERE r.branch = k.branch AND r.key = k.key) AS reported_on FROM k)
SELECT *, CASE WHEN gone > 0 THEN if(reported_on IS NULL, 'not_reported', 'agrees') WHEN enrolled > 0 THEN 'still_enrolled' ELSE 'unknown' END AS finding
FROM f
"""

LEAD_SOURCE_VALUE_SQL = f"""
WITH w AS (SELECT DISTINCT ON (deal_id) deal_id, status, created_at, {_KEY.format('name')} AS key,
             coalesce(nullif(lower(trim(source)), ''), 'desconhecido') AS source FROM leads ORDER BY deal_id, date DESC),
s AS (SELECT DISTINCT ON (student_id) student_id, branch, date, monthly_value, {_KEY.format('name')} AS key FROM students ORDER BY student_id, date DESC),
m AS (SELECT w.*, (SELECT count(*) FROM s WHERE s.key = w.key AND w.key <> '') AS people FROM w WHERE status = 'won'),
c AS (SELECT DISTINCT ON (s.student_id) m.source, s.* FROM m JOIN s ON s.key = m.key WHERE people = 1
      ORDER BY s.student_id, m.created_at NULLS LAST, m.deal_id),
e AS (SELECT c.*, date = (SELECT max(date) FROM students x WHERE x.branch = c.branch) AS enrolled,
        (SELECT sum(value) FROM financials f WHERE f.student_id = c.student_id
           AND f.date = (SELECT max(date) FROM financials g WHERE g.branch = f.branch)) AS owed FROM c)
SELECT source, (SELECT count(*) FROM m WHERE m.source = d.source) AS won_deals,
  (SELECT count(*) FROM m WHERE m.source = d.source AND people > 1) AS unclear_deals,
  (SELECT count(*) FROM e WHERE e.source = d.source) AS students, (SELECT count(*) FROM e WHERE e.source = d.source AND enrolled) AS enrolled,
  (SELECT coalesce(sum(monthly_value), 0.0) FROM e WHERE e.source = d.source AND enrolled) AS monthly_value,
  (SELECT coalesce(sum(owed), 0.0) FROM e WHERE e.source = d.source) AS overdue_value
FROM (SELECT DISTINCT source FROM m) d
"""

FAMILY_DEBTS_SQL = f"""
WITH RECURSIVE c AS (SELECT row_number() OVER () AS n, branch, nullif({_KEY.format('student_name')}, '') AS student,
    nullif({_KEY.format('responsible_name')}, '') AS guardian, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM contacts),
l AS (SELECT n, branch, 's' || student AS key FROM c WHERE student IS NOT NULL UNION SELECT n, branch, 'g' || guardian FROM c WHERE guardian IS NOT NULL
      UNION SELECT n, branch, 'p' || right(digits, 8) FROM c WHERE length(digits) >= 8),
t AS (SELECT DISTINCT a.n, b.n AS m FROM l a JOIN l b ON a.branch = b.branch AND a.key = b.key),
r AS (SELECT n, n AS m FROM c UNION SELECT r.n, t.m FROM r JOIN t ON r.m = t.n),
f AS (SELECT DISTINCT x.branch, x.student AS key, min(y.student) OVER (PARTITION BY x.n) AS family FROM r JOIN c x ON x.n = r.n JOIN c y ON y.n = r.m),
s AS (SELECT student_id, branch, arg_max({_KEY.format('name')}, date) FILTER ({_KEY.format('name')} <> '') AS key FROM students GROUP BY ALL),
d AS (SELECT f.* FROM financials f WHERE date = (SELECT max(date) FROM financials g WHERE g.branch = f.branch))
SELECT d.branch, coalesce(f.family, s.key, d.student_id) AS family, count(DISTINCT d.student_id) AS students, count(*) AS open_installments,
  sum(value) AS total_value, min(maturity) AS oldest_maturity
FROM d LEFT JOIN s ON s.student_id = d.student_id AND s.branch = d.branch LEFT JOIN f ON f.branch = d.branch AND f.key = s.key
GROUP BY ALL
"""
