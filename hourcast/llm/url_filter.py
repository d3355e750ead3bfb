"""Judge urls by allow and block rules and, where none fits, by a logistic regression on character n-grams.

The regression reads hashed n-grams of host and path and is trained from a
small table of labelled urls. Everything runs as DataFrame expressions and
Spark's own estimators.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.session import new_workspace

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SIZES = (3, 4, 5)
BUCKETS = 1 << 14

#: Rules as host and start of path. They hold for the host and all its subdomains; the longest fitting one decides.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}

#: Words usual in the addresses of unwanted sites (gambling, adult, pill, loan, piracy, advert and link-spam pages).
UNWANTED = """
casino poker slots jackpot roulette blackjack bet bets betting gambling lottery bingo pills viagra cialis pharmacy meds
steroids porn xxx adult sex nude cams escort hookup singles loans payday debt cash prize winner replica rolex warez crack
keygen torrent cheats ads adserver banner popup popunder tracker track click clicks spam farm backlinks seo clickbait cheap free win bonus miracle diet
""".split()
#: Words usual in the addresses of ordinary sites.
ORDINARY = """
news daily paper journal times post world city town council library museum theatre school university college science physics
history art music garden kitchen recipes bread travel maps weather forecast sports cycling football winter summer river
mountain forest market books novels letters archive forum article stories health hospital doctor patient clinic open data
software code guide manual install release project notes blog photo camera film cinema radio video studio design house home
family children people community church village bridge street park walk train flight hotel bakery coffee tea wine water
energy solar electric engine motor car bus bank insurance law court police fire army navy gallery painter poet
""".split()
#: Unwanted pages are taken to be this much rarer than ordinary ones, so that unfamiliar addresses are allowed.
ORDINARY_WEIGHT = 4.0


def lower_ascii(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty for a null or one without ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1))
    return host, F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    dotted, out = F.concat(F.lit("."), host), None
    for rule in sorted(rules, key=len, reverse=True):
        own, slash, start = rule.partition("/")
        fits = F.endswith(dotted, F.lit(f".{own}")) & F.startswith(path, F.lit(slash + start))
        out = F.when(fits, F.lit(rule)) if out is None else out.when(fits, F.lit(rule))
    return F.lit(None).cast("string") if out is None else out


def _features(urls: DataFrame) -> DataFrame:
    """``urls`` with a vector of the hashed n-grams of their ``host`` and ``path``."""
    text = urls.withColumn("_text", F.concat(F.lit("^"), lower_ascii(F.concat("host", "path")), F.lit("$")))
    grams = [
        f"transform(sequence(1, greatest(length(_text) - {n - 1}, 1)), i -> substring(_text, i, {n}))" for n in SIZES
    ]
    text = text.withColumn("_grams", F.expr(f"concat({', '.join(grams)})"))
    return HashingTF(inputCol="_grams", outputCol="_features", numFeatures=BUCKETS, binary=True).transform(text).drop("_text", "_grams")


def example_urls(spark: SparkSession) -> DataFrame:
    """A small labelled table: ``url``, made up from the words above, and ``label`` (1 for unwanted).

    Both kinds have the same forms of address, so only their words tell them apart.
    """
    forms = (
        "https://{site}.example.{end}/{language}/{n}", "http://www.{word}-{other}.example.{end}/", "https://{word}{other}.example.{end}/{language}/{n}/",
        "https://m.{other}.example.{end}/{word}/{n}.html", "https://blog{n}.example.{end}/{language}/{word}-{other}", "http://{word}{n}.{end}/index.php",
    )
    rows = []
    for label, words in ((1.0, UNWANTED), (0.0, ORDINARY)):
        for i, word in enumerate(words):
            for k, form in enumerate(forms):
                url = form.format(
                    site=("", "www.", "blog.", "m.")[(i + k) % 4] + word, word=word, other=words[(7 * i + 3 * k + 3) % len(words)],
                    end=("com", "net", "org")[(i + 2 * k) % 3], language=("en", "de", "fr", "es")[(i // 3 + k) % 4], n=(i * 37 + k * 101) % 1000,
                )
                rows.append(f"('{url}', {label}D)")
    return spark.sql(f"SELECT * FROM VALUES {', '.join(rows)} AS t(url, label)")


def train(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit the regression to a small table of ``url`` and ``label`` (1 for unwanted, 0 for ordinary).

    The model is written and read back, which leaves its training summary
    behind: that holds the session, and no task could be sent the model once
    the session has observed any metrics.
    """
    host, path = host_and_path(F.col("url"))
    weight = F.when(F.col("label") == 0, ORDINARY_WEIGHT).otherwise(1.0)
    features = _features(labelled.select("label", weight.alias("weight"), host.alias("host"), path.alias("path")))
    model = LogisticRegression(featuresCol="_features", labelCol="label", weightCol="weight", regParam=0.01, maxIter=50).fit(features)
    folder = new_workspace(labelled.sparkSession, "url-model")
    model.save(folder)
    return LogisticRegressionModel.load(folder)


def held_out_errors(labelled: DataFrame) -> dict[float, float]:
    """Share of wrong verdicts by label on a fifth of the urls, after training on the others."""
    held_out = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    judged = judge_urls(labelled.where(held_out).withColumn("page_id", F.col("label")), train(labelled.where(~held_out)), rules={})
    wrong = F.avg(((F.col("verdict") == "block") != (F.col("page_id") == 1)).cast("double"))
    return dict(judged.groupBy("page_id").agg(wrong).collect())


def judge_urls(pages: DataFrame, model: LogisticRegressionModel, rules: dict[str, str] = RULES) -> DataFrame:
    """Allow or block every page by its url.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored. Returns
    ``page_id``, ``host``, ``path``, ``rule`` (the longest fitting one or null),
    ``verdict`` (the rule's, else the regression's) and ``unwanted`` (its
    probability). A null url or one without ``://`` has an empty host and path,
    no rule, and is allowed; repeated rows are judged alike.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = _features(urls).withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    model.setPredictionCol("").setRawPredictionCol("").setProbabilityCol("_probability")
    judged = model.transform(urls).withColumn("unwanted", vector_to_array("_probability")[1])
    by_rule = F.lit(None).cast("string")
    for verdict in sorted(set(rules.values())):
        by_rule = F.when(F.col("rule").isin([r for r, v in rules.items() if v == verdict]), verdict).otherwise(by_rule)
    learned = F.when((F.col("host") != "") & (F.col("unwanted") > 0.5), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce(by_rule, learned).alias("verdict"), "unwanted")
