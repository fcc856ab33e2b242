"""Reference SQL of the jobs, for DuckDB over the raw extracts registered as views.

Each constant states what one job returns, written independently of the Spark
code (plain joins, range joins and window functions); the tests run it over
the same tables and compare. Jobs whose result is an estimate, a fitted model
or a file round trip have no entry here.
"""

from __future__ import annotations

LINES_CTE = "lines AS (SELECT DISTINCT * FROM pos_sale_details)"

BASKET_LINES_CTE = (
    LINES_CTE
    + """,
bl AS (
  SELECT s.PosSaleHdrRno AS TransactionID, s.PosSaleDtlRno AS LineItemID, s.Seq, p.LongName AS PartName,
         s.Qty, s.UnitPrice, s.ExtPrice, s.CreDtTm
  FROM lines s JOIN parts p ON p.PartRno = s.PartRno
  WHERE p.LongName IS NOT NULL)"""
)

DAILY_SALES_CTE = (
    LINES_CTE
    + """,
daily_sales AS (
  SELECT CAST(s.CreDtTm AS DATE) AS Date, COUNT(s.Qty)::BIGINT AS TotalPartsSold,
         CAST(SUM(s.UnitPrice) AS DECIMAL(18,2)) AS TotalPrice
  FROM lines s JOIN parts p ON p.PartRno = s.PartRno
  WHERE s.PartRno <> 285
  GROUP BY 1)"""
)

STAYS_CTE = """v AS (SELECT DISTINCT * FROM vehicles),
vd AS (
  SELECT VehicleRno, Year, Make, Model, Color, YardDtTm,
         CAST(YardDtTm AS DATE) AS e, CAST(CrushDtTm AS DATE) AS r,
         CAST(CAST(CrushDtTm AS DATE) - CAST(YardDtTm AS DATE) AS INTEGER) AS DaysOnYard
  FROM v),
vm AS (SELECT AVG(DaysOnYard) AS m FROM vd),
stays AS (
  SELECT VehicleRno, Year, Make, Model, Color, YardDtTm,
         COALESCE(e, r - CAST(CEIL(vm.m) AS INTEGER)) AS YardEnterDate,
         COALESCE(r, e + CAST(FLOOR(vm.m) AS INTEGER)) AS YardRemovalDate,
         DaysOnYard
  FROM vd, vm
  WHERE e IS NOT NULL OR r IS NOT NULL)"""

MODEL_KEY = "COALESCE(Model, 'UNKNOWN')"
YEAR_MODEL_KEY = "COALESCE(CAST(Year AS VARCHAR), 'UNKNOWN') || '_' || COALESCE(Model, 'UNKNOWN')"

DAILY_SALES_SQL = f"""WITH {DAILY_SALES_CTE}
SELECT Date, TotalPartsSold, TotalPrice FROM daily_sales ORDER BY Date"""

POS_LINES_SQL = f"""WITH {LINES_CTE}
SELECT p.PartRno, p.PartId, p.LongName AS PartName, s.PosSaleDtlRno AS LineItemID, s.PosSaleHdrRno AS TransactionID,
       s.Seq, s.PartPriceRno, s.Qty, s.UnitPrice, s.ExtPrice, s.CreDtTm
FROM lines s JOIN parts p ON p.PartRno = s.PartRno"""

GATE_VISITS_DAILY_SQL = f"""WITH {LINES_CTE}
SELECT CAST(CreDtTm AS DATE) AS Date, COUNT(*)::BIGINT AS FeeLines,
       COUNT(DISTINCT PosSaleHdrRno)::BIGINT AS Receipts, CAST(SUM(ExtPrice) AS DECIMAL(28,2)) AS FeeRevenue
FROM lines WHERE PartRno = 285 GROUP BY 1"""

MONTHLY_PART_SALES_SQL = f"""WITH {BASKET_LINES_CTE}
SELECT CAST(date_trunc('month', CreDtTm) AS DATE) AS Month, PartName, COUNT(*)::BIGINT AS Lines,
       COALESCE(SUM(Qty), 0)::BIGINT AS Units, CAST(COALESCE(SUM(ExtPrice), 0) AS DECIMAL(28,2)) AS Revenue
FROM bl GROUP BY 1, 2"""

VEHICLE_STAYS_SQL = f"""WITH {STAYS_CTE}
SELECT VehicleRno, Year, Make, Model, Color, YardEnterDate, YardRemovalDate, DaysOnYard
FROM stays ORDER BY YardDtTm NULLS FIRST, VehicleRno"""

MEAN_STAY_SQL = """WITH v AS (SELECT DISTINCT * FROM vehicles),
d AS (SELECT CAST(CrushDtTm AS DATE) - CAST(YardDtTm AS DATE) AS days FROM v)
SELECT AVG(days)::DOUBLE AS MeanDaysOnYard, COUNT(days)::BIGINT AS CompleteStays FROM d"""

DATE_SPINE_SQL = f"""WITH {STAYS_CTE},
b AS (SELECT MIN(YardEnterDate) AS lo, MAX(YardEnterDate) AS hi FROM stays)
SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS Date FROM b"""

YARD_DAYS_BY_TYPE_SQL = f"""WITH {STAYS_CTE}
SELECT {MODEL_KEY} AS feature, COUNT(*)::BIGINT AS Vehicles,
       COALESCE(SUM(CASE WHEN YardRemovalDate - YardEnterDate + 1 > 0 THEN YardRemovalDate - YardEnterDate + 1 ELSE 0 END), 0)::BIGINT AS YardDays,
       AVG(DaysOnYard)::DOUBLE AS MeanDaysOnYard
FROM stays GROUP BY 1"""


def presence_sql(binary: bool, key: str, target: str) -> str:
    """Presence by a plain range join: every (labelled spine day, feature), counting covering stays."""
    value = "CASE WHEN COALESCE(c.c, 0) > 0 THEN 1 ELSE 0 END" if binary else "COALESCE(c.c, 0)"
    return f"""WITH {DAILY_SALES_CTE}, {STAYS_CTE},
keyed AS (SELECT {key} AS feature, YardEnterDate AS e, YardRemovalDate AS r FROM stays),
b AS (SELECT MIN(e) AS lo, MAX(e) AS hi FROM keyed),
days AS (SELECT s.Date, s.{target} FROM daily_sales s, b WHERE s.{target} IS NOT NULL AND s.Date BETWEEN b.lo AND b.hi),
feats AS (SELECT DISTINCT feature FROM keyed),
cnt AS (SELECT d.Date, k.feature, COUNT(*) AS c FROM days d JOIN keyed k ON k.e <= d.Date AND d.Date <= k.r GROUP BY 1, 2)
SELECT d.Date, f.feature, CAST({value} AS INTEGER) AS value, d.{target}
FROM days d CROSS JOIN feats f LEFT JOIN cnt c ON c.Date = d.Date AND c.feature = f.feature"""


PRESENCE_FEATURES_SQL = presence_sql(True, MODEL_KEY, "TotalPartsSold")
PRESENCE_COUNT_MODEL_SQL = presence_sql(False, MODEL_KEY, "TotalPartsSold")
PRESENCE_COUNT_YEAR_MODEL_SQL = presence_sql(False, YEAR_MODEL_KEY, "TotalPartsSold")
PRESENCE_COUNT_YEAR_MODEL_PRICE_SQL = presence_sql(False, YEAR_MODEL_KEY, "TotalPrice")


def presence_modes_sql() -> str:
    parts = []
    for presence, binary in (("binary", True), ("continuous", False)):
        for key_type, key in (("model", MODEL_KEY), ("year_model", YEAR_MODEL_KEY)):
            for target in ("TotalPartsSold", "TotalPrice"):
                parts.append(
                    f"""SELECT '{presence}' AS presence, '{key_type}' AS key_type, '{target}' AS target, Date, feature, value,
       CAST({target} AS DECIMAL(18,2)) AS target_value
FROM ({presence_sql(binary, key, target)})"""
                )
    return "\nUNION ALL\n".join(parts)


PRESENCE_MODES_SQL = presence_modes_sql()

SALES_VS_YARD_DAILY_SQL = f"""WITH {DAILY_SALES_CTE}, {STAYS_CTE}
SELECT s.Date, s.TotalPartsSold, s.TotalPrice,
       (SELECT COUNT(*) FROM stays k WHERE k.YardEnterDate <= s.Date AND s.Date <= k.YardRemovalDate)::BIGINT AS VehiclesOnYard
FROM daily_sales s"""

BASKETS_SQL = f"""WITH {BASKET_LINES_CTE}
SELECT TransactionID, list(PartName ORDER BY Seq ASC NULLS FIRST, LineItemID ASC) AS PartNames FROM bl GROUP BY 1"""

BASKET_COUNTS_CTE = (
    BASKET_LINES_CTE
    + """,
basket_counts AS (
  SELECT TransactionLists, COUNT(*)::BIGINT AS Count
  FROM (SELECT TransactionID, list_sort(list(PartName)) AS TransactionLists FROM bl GROUP BY 1)
  GROUP BY 1)"""
)

BASKET_COUNTS_SQL = f"WITH {BASKET_COUNTS_CTE} SELECT TransactionLists, Count FROM basket_counts"

TOP_BASKETS_SQL = f"""WITH {BASKET_COUNTS_CTE}
SELECT CAST(row_number() OVER (ORDER BY Count DESC, TransactionLists ASC) AS INTEGER) AS Rank, TransactionLists, Count
FROM basket_counts WHERE len(TransactionLists) >= 2
ORDER BY Rank LIMIT 500"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""WITH {BASKET_LINES_CTE}
SELECT Lines, COUNT(*)::BIGINT AS Receipts
FROM (SELECT TransactionID, CAST(COUNT(*) AS INTEGER) AS Lines FROM bl GROUP BY 1) GROUP BY 1"""

PAIR_COUNTS_CTE = (
    BASKET_LINES_CTE
    + """,
g AS (SELECT TransactionID, PartName, COUNT(*) AS n FROM bl GROUP BY 1, 2),
names AS (SELECT DISTINCT PartName FROM bl),
co AS (
  SELECT a.PartName AS p1, b.PartName AS p2, SUM(a.n * b.n) AS c
  FROM g a JOIN g b ON a.TransactionID = b.TransactionID AND a.PartName < b.PartName GROUP BY 1, 2),
pair_counts AS (
  SELECT x.PartName AS Part1, y.PartName AS Part2, COALESCE(co.c, 0)::BIGINT AS Count
  FROM names x JOIN names y ON x.PartName < y.PartName
  LEFT JOIN co ON co.p1 = x.PartName AND co.p2 = y.PartName)"""
)

PAIR_COUNTS_SQL = f"WITH {PAIR_COUNTS_CTE} SELECT Part1, Part2, Count FROM pair_counts"

PAIR_COUNT_REPORT_SQL = f"""WITH {PAIR_COUNTS_CTE}
SELECT row_number() OVER (ORDER BY Count DESC, Part1 ASC, Part2 ASC)::BIGINT AS Position, Part1, Part2, Count
FROM pair_counts"""

DIRECTED_PAIRS_CTE = (
    PAIR_COUNTS_CTE
    + """,
directed AS (
  SELECT Part1, Part2, Count FROM pair_counts
  UNION ALL SELECT Part2 AS Part1, Part1 AS Part2, Count FROM pair_counts)"""
)

DIRECTED_PAIRS_SQL = f"WITH {DIRECTED_PAIRS_CTE} SELECT Part1, Part2, Count FROM directed"

PART_TOTALS_BODY = """SELECT PartName, CAST(COALESCE(SUM(Qty * UnitPrice), 0) AS DECIMAL(38,2)) AS TotalPrice,
       COUNT(*)::BIGINT AS PartCount, COALESCE(SUM(Qty), 0)::BIGINT AS TotalPartQuantity
FROM bl GROUP BY 1"""

PART_TOTALS_SQL = f"WITH {BASKET_LINES_CTE}\n{PART_TOTALS_BODY}"

ENRICH_LINES_SQL = f"""WITH {BASKET_LINES_CTE}, t AS ({PART_TOTALS_BODY})
SELECT b.LineItemID, b.TransactionID, b.PartName, b.Qty, b.UnitPrice,
       CAST(b.Qty * b.UnitPrice AS DECIMAL(38,2)) AS TotalPrice, t.PartCount, t.TotalPartQuantity
FROM bl b JOIN t ON t.PartName = b.PartName"""

AFFINITY_CTE = f"""{DIRECTED_PAIRS_CTE}, t AS ({PART_TOTALS_BODY}),
report AS (
  SELECT d.Part1, d.Part2, d.Count,
         CAST(t1.TotalPrice AS DOUBLE) AS TotalPrice_Part1, t1.PartCount AS PartCount_x, t1.TotalPartQuantity AS TotalPartQuantity_x,
         CAST(t2.TotalPrice AS DOUBLE) AS TotalPrice_Part2, t2.PartCount AS PartCount_y, t2.TotalPartQuantity AS TotalPartQuantity_y,
         round_even(CAST(d.Count AS DOUBLE) / CAST(t1.PartCount AS DOUBLE) * 100, 0) / 100 AS PartSaleRatio,
         round_even(CAST(t1.TotalPrice AS DOUBLE) / CAST(t1.PartCount AS DOUBLE) * 100, 0) / 100 AS Part1_Average_Price
  FROM directed d LEFT JOIN t t1 ON t1.PartName = d.Part1 LEFT JOIN t t2 ON t2.PartName = d.Part2)"""

PAIR_AFFINITY_REPORT_SQL = f"WITH {AFFINITY_CTE} SELECT * FROM report"

PART_TOP_PARTNERS_SQL = f"""WITH {AFFINITY_CTE},
ranked AS (
  SELECT Part1, CAST(row_number() OVER (PARTITION BY Part1 ORDER BY Count DESC, Part2 ASC) AS INTEGER) AS Rank,
         Part2, Count, PartSaleRatio
  FROM report WHERE Count > 0)
SELECT Part1, Rank, Part2, Count, PartSaleRatio FROM ranked WHERE Rank <= 5"""

PART_MEAN_PRICE_BODY = """SELECT PartName,
       CASE WHEN COUNT(UnitPrice) = 0 THEN NULL ELSE CAST(SUM(UnitPrice) AS DOUBLE) / COUNT(UnitPrice) END AS AvgUnitPrice
FROM bl GROUP BY 1"""

PART_MEAN_PRICE_SQL = f"WITH {BASKET_LINES_CTE}\n{PART_MEAN_PRICE_BODY}"

PAIR_VALUE_CTE = f"""{BASKET_LINES_CTE},
o AS (
  SELECT TransactionID, LineItemID, PartName,
         row_number() OVER (PARTITION BY TransactionID ORDER BY Seq ASC NULLS FIRST, LineItemID ASC) AS pos,
         COALESCE(SUM(Qty) OVER w, 0) AS nq,
         CASE WHEN COUNT(UnitPrice) OVER w = 0 THEN NULL
              ELSE CAST(SUM(UnitPrice) OVER w AS DOUBLE) / COUNT(UnitPrice) OVER w END AS np
  FROM bl WINDOW w AS (PARTITION BY TransactionID, PartName)),
pv AS (
  SELECT a.TransactionID, a.LineItemID AS LineItemID1, b.LineItemID AS LineItemID2, a.PartName AS Part1, b.PartName AS Part2,
         CAST(a.nq AS BIGINT) AS Part1_Qty, CAST(b.nq AS BIGINT) AS Part2_Qty,
         CASE WHEN a.nq = 0 THEN 0.0 ELSE CAST(b.nq AS DOUBLE) / CAST(a.nq AS DOUBLE) END AS PartRatio,
         a.np AS Part1AvgPrice, b.np AS Part2AvgPrice,
         (CASE WHEN a.nq = 0 THEN 0.0 ELSE CAST(b.nq AS DOUBLE) / CAST(a.nq AS DOUBLE) END) * b.np AS AddedValue
  FROM o a JOIN o b ON a.TransactionID = b.TransactionID AND a.pos < b.pos)"""

TRANSACTION_PAIR_VALUE_SQL = f"WITH {PAIR_VALUE_CTE} SELECT * FROM pv"

COMPLETE_ADDED_VALUE_SQL = f"""WITH {PAIR_VALUE_CTE}
SELECT Part1 AS Part, AVG(Part1AvgPrice) AS BaseValue, COALESCE(SUM(AddedValue), 0.0) AS TotalAddedValue,
       AVG(Part1AvgPrice) + COALESCE(SUM(AddedValue), 0.0) AS CompleteValue
FROM pv GROUP BY 1"""

POOLED_PAIR_VALUE_SQL = f"""WITH {BASKET_LINES_CTE},
g AS (SELECT TransactionID, PartName, COUNT(*) AS n, COALESCE(SUM(Qty), 0) AS q FROM bl GROUP BY 1, 2),
pr AS (
  SELECT a.PartName AS p1, b.PartName AS p2,
         CASE WHEN a.PartName = b.PartName THEN a.n * (a.n - 1) // 2 ELSE a.n * b.n END AS w, a.q AS q1, b.q AS q2
  FROM g a JOIN g b ON a.TransactionID = b.TransactionID AND a.PartName <= b.PartName),
pooled AS (SELECT p1, p2, SUM(w * q1)::BIGINT AS q1, SUM(w * q2)::BIGINT AS q2 FROM pr WHERE w > 0 GROUP BY 1, 2),
mp AS ({PART_MEAN_PRICE_BODY})
SELECT p1 AS Part1, p2 AS Part2, q1 AS Part1_Qty, q2 AS Part2_Qty,
       CASE WHEN q1 = 0 THEN 0.0 ELSE CAST(q2 AS DOUBLE) / CAST(q1 AS DOUBLE) END AS PartRatio,
       m1.AvgUnitPrice AS Part1AvgPrice, m2.AvgUnitPrice AS Part2AvgPrice,
       (CASE WHEN q1 = 0 THEN 0.0 ELSE CAST(q2 AS DOUBLE) / CAST(q1 AS DOUBLE) END) * m2.AvgUnitPrice AS AddedValue
FROM pooled LEFT JOIN mp m1 ON m1.PartName = p1 LEFT JOIN mp m2 ON m2.PartName = p2"""

COUNT_PRESENCE_CTE = f"presence AS ({PRESENCE_COUNT_YEAR_MODEL_SQL.replace(chr(10), chr(10) + '  ')})"

POPULARITY_CTE = f"""{COUNT_PRESENCE_CTE},
popularity AS (SELECT feature, SUM(value)::BIGINT AS total FROM presence GROUP BY 1)"""

FEATURE_POPULARITY_SQL = f"WITH {POPULARITY_CTE} SELECT feature, total FROM popularity"

POPULARITY_QUANTILE_SQL = f"""WITH {POPULARITY_CTE}
SELECT 0.1::DOUBLE AS q, quantile_cont(total, 0.1)::DOUBLE AS threshold FROM popularity
UNION ALL
SELECT 0.5::DOUBLE AS q, quantile_cont(total, 0.5)::DOUBLE AS threshold FROM popularity"""

PRUNED_CTE = f"""{POPULARITY_CTE},
pruned AS (
  SELECT p.* FROM presence p JOIN popularity t ON t.feature = p.feature
  WHERE t.total > (SELECT quantile_cont(total, 0.1) FROM popularity))"""

PRUNE_RARE_FEATURES_SQL = f"WITH {PRUNED_CTE} SELECT Date, feature, value, TotalPartsSold FROM pruned"

TOP_FEATURES_SQL = f"""WITH {POPULARITY_CTE},
ranked AS (SELECT feature, row_number() OVER (ORDER BY total DESC, feature ASC) AS rk FROM popularity),
n AS (SELECT GREATEST(1, COUNT(DISTINCT Date) // 100) AS keep FROM presence)
SELECT p.Date, p.feature, p.value, p.TotalPartsSold
FROM presence p JOIN ranked r ON r.feature = p.feature, n WHERE r.rk <= n.keep"""

TOP_FEATURES_PRICE_SQL = f"""WITH presence AS ({PRESENCE_COUNT_YEAR_MODEL_PRICE_SQL}),
popularity AS (SELECT feature, SUM(value) AS total FROM presence GROUP BY 1),
ranked AS (SELECT feature, row_number() OVER (ORDER BY total DESC, feature ASC) AS rk FROM popularity),
n AS (SELECT GREATEST(1, COUNT(DISTINCT Date) // 100) AS keep FROM presence)
SELECT p.Date, p.feature, p.value, p.TotalPrice
FROM presence p JOIN ranked r ON r.feature = p.feature, n WHERE r.rk <= n.keep"""

YEAR_MODEL_SALES_LIFT_SQL = f"""WITH n AS ({PRESENCE_COUNT_YEAR_MODEL_SQL}), p AS ({PRESENCE_COUNT_YEAR_MODEL_PRICE_SQL}),
both_targets AS (
  SELECT 'TotalPartsSold' AS target, feature, value AS n, CAST(TotalPartsSold AS DOUBLE) AS y FROM n
  UNION ALL SELECT 'TotalPrice', feature, value, CAST(TotalPrice AS DOUBLE) FROM p)
SELECT target, feature, COUNT(*) FILTER (n > 0) AS PresentDays, COUNT(*) FILTER (n = 0) AS AbsentDays,
       AVG(y) FILTER (n > 0) AS MeanPresent, AVG(y) FILTER (n = 0) AS MeanAbsent,
       CASE WHEN MIN(n) < MAX(n) AND MIN(y) < MAX(y) THEN ROUND(CORR(n, y), 4) END AS Correlation
FROM both_targets GROUP BY 1, 2"""

STAY_SURVIVAL_SQL = """WITH v AS (SELECT DISTINCT * FROM vehicles),
d AS (SELECT COALESCE(Model, 'UNKNOWN') AS feature, CAST(YardDtTm AS DATE) AS e, CAST(CrushDtTm AS DATE) AS r FROM v),
last_day AS (SELECT GREATEST(MAX(e), MAX(r)) AS day FROM d),
s AS (SELECT feature, COALESCE(r, day) - e AS stay, r IS NOT NULL AS gone FROM d, last_day WHERE e IS NOT NULL AND (r IS NULL OR r >= e)),
n AS (
  SELECT g.feature, g.stay AS Days, COUNT(*) AS AtRisk, COUNT(*) FILTER (s.gone AND s.stay = g.stay) AS Removed
  FROM (SELECT DISTINCT feature, stay FROM s WHERE gone) g JOIN s ON s.feature = g.feature AND s.stay >= g.stay
  GROUP BY 1, 2)
SELECT feature, CAST(Days AS INTEGER) AS Days, AtRisk, Removed,
       PRODUCT(1 - Removed / AtRisk) OVER (PARTITION BY feature ORDER BY Days) AS ShareLeft
FROM n"""

REVENUE_CHANGE_BY_PART_SQL = f"""WITH m AS ({MONTHLY_PART_SALES_SQL}),
span AS (SELECT MIN(Month) + INTERVAL 12 MONTH AS lo, MAX(Month) AS hi FROM m),
ago AS (SELECT CAST(Month + INTERVAL 12 MONTH AS DATE) AS Month, PartName, Units, Revenue FROM m),
b AS (
  SELECT COALESCE(m.Month, ago.Month) AS Month, COALESCE(m.PartName, ago.PartName) AS PartName,
         COALESCE(m.Units, 0) AS u, COALESCE(ago.Units, 0) AS v, COALESCE(m.Revenue, 0) AS now, COALESCE(ago.Revenue, 0) AS before
  FROM m FULL JOIN ago ON m.Month = ago.Month AND m.PartName = ago.PartName),
x AS (SELECT *, CAST((u - v) * CAST(before * 100 AS BIGINT) AS HUGEINT) AS c FROM b, span WHERE Month BETWEEN lo AND hi),
y AS (SELECT *, CASE WHEN u > 0 AND v > 0 THEN CAST(SIGN(c) * ((2 * ABS(c) + v) // (2 * v)) AS DECIMAL(28,0)) / 100 ELSE 0 END AS volume FROM x)
SELECT Month, PartName, CAST(now AS DECIMAL(28,2)) AS Revenue, CAST(before AS DECIMAL(28,2)) AS RevenueYearAgo,
       CAST(volume AS DECIMAL(28,2)) AS VolumeEffect,
       CAST(CASE WHEN u > 0 AND v > 0 THEN now - before - CAST(volume AS DECIMAL(28,2)) ELSE 0 END AS DECIMAL(28,2)) AS PriceEffect,
       CAST(CASE WHEN u > 0 AND v > 0 THEN 0 ELSE now - before END AS DECIMAL(28,2)) AS RangeEffect
FROM y"""

PART_DEMAND_BY_VEHICLE_SQL = f"""WITH presence AS ({PRESENCE_COUNT_MODEL_SQL}),
{BASKET_LINES_CTE},
sold AS (
  SELECT p.LongName AS PartName, CAST(s.CreDtTm AS DATE) AS Date, COUNT(*) AS n
  FROM lines s JOIN parts p ON p.PartRno = s.PartRno
  WHERE s.PartRno <> 285 AND s.Qty IS NOT NULL AND p.LongName IS NOT NULL AND CAST(s.CreDtTm AS DATE) IN (SELECT Date FROM presence)
  GROUP BY 1, 2),
grid AS (
  SELECT names.PartName, presence.feature, presence.value AS x, COALESCE(sold.n, 0) AS y
  FROM (SELECT DISTINCT PartName FROM sold) names CROSS JOIN presence
  LEFT JOIN sold ON sold.PartName = names.PartName AND sold.Date = presence.Date)
SELECT PartName, feature, SUM(y)::BIGINT AS PartsSold,
       CASE WHEN MIN(x) < MAX(x) AND MIN(y) < MAX(y) THEN ROUND(CORR(x, y), 4) END AS Correlation
FROM grid GROUP BY 1, 2"""

DAILY_SALES_RECONCILIATION_SQL = """WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY PosSaleDtlRno) AS copy FROM pos_sale_details),
classed AS (
  SELECT CAST(CreDtTm AS DATE) AS Date, ExtPrice,
         CASE WHEN copy > 1 THEN 'repeated' WHEN PartRno IS NULL THEN 'no part'
              WHEN PartRno NOT IN (SELECT PartRno FROM parts) THEN 'unknown'
              WHEN PartRno = 285 THEN 'fee' WHEN Qty IS NULL THEN 'no quantity' ELSE 'counted' END AS class
  FROM numbered)
SELECT Date, COUNT(*) AS RawRows, COUNT(*) FILTER (class = 'repeated') AS RepeatedRows,
       COUNT(*) FILTER (class = 'no part') AS NoPartLines, COUNT(*) FILTER (class = 'unknown') AS UnknownPartLines,
       COUNT(*) FILTER (class = 'fee') AS FeeLines, COUNT(*) FILTER (class = 'no quantity') AS NoQtyLines,
       COUNT(*) FILTER (class = 'counted') AS CountedLines,
       CAST(COALESCE(SUM(ExtPrice) FILTER (class IN ('no part', 'unknown')), 0) AS DECIMAL(28,2)) AS UnmatchedRevenue
FROM classed GROUP BY 1"""

CATALOGUE_NAME_MAP_SQL = f"""WITH {BASKET_LINES_CTE},
sold AS (SELECT PartName, COUNT(*) AS n FROM bl GROUP BY 1),
spellings AS (
  SELECT DISTINCT LongName, COALESCE(n, 0) AS n,
         TRIM(regexp_replace(LOWER(LongName), '[\\s\\v\\p{{Z}}\\x{{85}}]+', ' ', 'g')) AS name
  FROM parts LEFT JOIN sold ON PartName = LongName WHERE LongName IS NOT NULL),
ranked AS (
  SELECT *, FIRST_VALUE(LongName) OVER (PARTITION BY name ORDER BY n DESC, LongName) AS CleanName,
         COUNT(*) OVER (PARTITION BY name) AS Spellings, SUM(n) OVER (PARTITION BY name)::BIGINT AS GroupLines
  FROM spellings)
SELECT p.PartRno, p.LongName, r.CleanName, r.Spellings, r.GroupLines
FROM parts p JOIN ranked r ON r.LongName = p.LongName"""

STANDARDIZE_FEATURES_SQL = f"""WITH {PRUNED_CTE},
stats AS (SELECT feature, AVG(value) AS mu, STDDEV_POP(value) AS sd FROM pruned GROUP BY 1)
SELECT p.Date, p.feature,
       CASE WHEN s.sd = 0 THEN 0.0 ELSE (p.value - s.mu) / s.sd END AS z
FROM pruned p JOIN stats s ON s.feature = p.feature"""

TRAIN_TEST_SPLIT_SQL = f"""WITH {PRUNED_CTE},
rows AS (SELECT DISTINCT Date FROM pruned),
copies AS (SELECT Date, CAST(c AS INTEGER) AS copy FROM rows, range(1, 3) t(c)),
x AS (
  SELECT Date, copy,
         42 * 0.41421356237309515::DOUBLE + CAST(Date - DATE '1970-01-01' AS DOUBLE) 
         * (0.6180339887498949::DOUBLE * sqrt(CAST(copy * copy + 1 AS DOUBLE))) AS x
  FROM copies),
u AS (SELECT Date, copy, x - floor(x) AS u FROM x)
SELECT Date, copy, u < 0.2 AS holdout,
       CASE WHEN u < 0.2 THEN NULL ELSE CAST(LEAST(floor((u - 0.2) / 0.16), 4) AS INTEGER) END AS fold
FROM u"""

NEG_MAPE_BASELINE_SQL = f"""WITH {DAILY_SALES_CTE}, {STAYS_CTE},
b AS (SELECT MIN(YardEnterDate) AS lo, MAX(YardEnterDate) AS hi FROM stays),
y AS (
  SELECT 'TotalPartsSold' AS target, CAST(TotalPartsSold AS DOUBLE) AS y FROM daily_sales, b
  WHERE TotalPartsSold IS NOT NULL AND Date BETWEEN b.lo AND b.hi
  UNION ALL
  SELECT 'TotalPrice' AS target, CAST(TotalPrice AS DOUBLE) AS y FROM daily_sales, b
  WHERE TotalPrice IS NOT NULL AND Date BETWEEN b.lo AND b.hi),
m AS (SELECT target, AVG(y) AS p FROM y GROUP BY 1)
SELECT y.target, COUNT(*)::BIGINT AS days,
       -AVG(ABS(y.y - m.p) / GREATEST(ABS(y.y), 2.220446049250313e-16)) AS score
FROM y JOIN m ON m.target = y.target GROUP BY 1"""


CSV_SOURCE_SQL = f"""WITH {DAILY_SALES_CTE}
SELECT TotalPartsSold, TotalPrice, Date FROM daily_sales"""

TUNING_RESULTS_SINK_SQL = f"""SELECT 'baseline' AS model, target, 0.1::DOUBLE AS quantile, 1 AS multiplier,
       score AS mean_test_score, 0.0::DOUBLE AS std_test_score
FROM ({NEG_MAPE_BASELINE_SQL})"""


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL."""
    return {
        "daily_sales": DAILY_SALES_SQL,
        "pos_lines": POS_LINES_SQL,
        "gate_visits_daily": GATE_VISITS_DAILY_SQL,
        "monthly_part_sales": MONTHLY_PART_SALES_SQL,
        "vehicle_stays": VEHICLE_STAYS_SQL,
        "mean_stay": MEAN_STAY_SQL,
        "date_spine": DATE_SPINE_SQL,
        "yard_days_by_type": YARD_DAYS_BY_TYPE_SQL,
        "presence_features": PRESENCE_FEATURES_SQL,
        "presence_count_model": PRESENCE_COUNT_MODEL_SQL,
        "presence_count_year_model": PRESENCE_COUNT_YEAR_MODEL_SQL,
        "presence_count_year_model_price": PRESENCE_COUNT_YEAR_MODEL_PRICE_SQL,
        "presence_modes": PRESENCE_MODES_SQL,
        "sales_vs_yard_daily": SALES_VS_YARD_DAILY_SQL,
        "baskets": BASKETS_SQL,
        "basket_counts": BASKET_COUNTS_SQL,
        "top_baskets": TOP_BASKETS_SQL,
        "basket_size_distribution": BASKET_SIZE_DISTRIBUTION_SQL,
        "pair_counts": PAIR_COUNTS_SQL,
        "pair_count_report": PAIR_COUNT_REPORT_SQL,
        "directed_pairs": DIRECTED_PAIRS_SQL,
        "part_totals": PART_TOTALS_SQL,
        "enrich_lines": ENRICH_LINES_SQL,
        "pair_affinity_report": PAIR_AFFINITY_REPORT_SQL,
        "part_top_partners": PART_TOP_PARTNERS_SQL,
        "part_mean_price": PART_MEAN_PRICE_SQL,
        "transaction_pair_value": TRANSACTION_PAIR_VALUE_SQL,
        "complete_added_value": COMPLETE_ADDED_VALUE_SQL,
        "pooled_pair_value": POOLED_PAIR_VALUE_SQL,
        "feature_popularity": FEATURE_POPULARITY_SQL,
        "popularity_quantile": POPULARITY_QUANTILE_SQL,
        "prune_rare_features": PRUNE_RARE_FEATURES_SQL,
        "top_features": TOP_FEATURES_SQL,
        "top_features_price": TOP_FEATURES_PRICE_SQL,
        "year_model_sales_lift": YEAR_MODEL_SALES_LIFT_SQL,
        "stay_survival": STAY_SURVIVAL_SQL,
        "revenue_change_by_part": REVENUE_CHANGE_BY_PART_SQL,
        "part_demand_by_vehicle": PART_DEMAND_BY_VEHICLE_SQL,
        "daily_sales_reconciliation": DAILY_SALES_RECONCILIATION_SQL,
        "catalogue_name_map": CATALOGUE_NAME_MAP_SQL,
        "standardize_features": STANDARDIZE_FEATURES_SQL,
        "train_test_split": TRAIN_TEST_SPLIT_SQL,
        "neg_mape_baseline": NEG_MAPE_BASELINE_SQL,
        # Maintained, staged or round-tripped versions equal their batch jobs.
        "daily_sales_stream": DAILY_SALES_SQL,
        "daily_sales_merge": DAILY_SALES_SQL,
        "part_totals_stream": PART_TOTALS_SQL,
        "basket_counts_stream": BASKET_COUNTS_SQL,
        "pos_lines_stream": POS_LINES_SQL,
        "vehicle_stays_stream": VEHICLE_STAYS_SQL,
        "csv_sink": TOP_BASKETS_SQL,
        "json_snapshot": DAILY_SALES_SQL,
        "presence_binary_snapshot": PRESENCE_FEATURES_SQL,
        "presence_count_snapshot": PRESENCE_COUNT_MODEL_SQL,
        "csv_source": CSV_SOURCE_SQL,
        "vehicle_csv_stays": VEHICLE_STAYS_SQL,
        "tuning_results_sink": TUNING_RESULTS_SINK_SQL,
    }
