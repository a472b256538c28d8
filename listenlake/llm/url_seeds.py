"""A table of labelled urls for the url classifier to learn from, where a caller has none.

It is made by rule from words for what a crawl should skip (gambling, drugs, adult content,
advertising, spam, pirated files, quick money) and words for ordinary sites. Both kinds get the
same endings and paths, so that only the words tell them apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BLOCKED = """
casino poker roulette jackpot betting gambling lottery slots blackjack bookmaker
viagra cialis pills steroids pharmacy painkillers weightloss
porn xxx sex nude escort camgirls hentai fetish erotic
adserver adclick adtrack popunder clickbait banner affiliate
spam linkfarm backlinks fakefollowers mailblast
warez torrent cracked keygen pirated serials
payday quickloan forex getrich bitcoindouble
"""

ALLOWED = """
library museum university school history science physics chemistry biology astronomy
news weather radio journal magazine gazette chronicle
garden kitchen recipe bakery coffee restaurant market
travel mountain river forest island harbour railway bicycle
music theatre poetry painting photography cinema orchestra
football tennis chess running swimming
software linux manual database compiler hardware
hospital doctor dentist council parliament charity church
village county national northern western street bridge castle
teacher student family wedding children animals insects flowers vegetables
furniture clothing jewellery engine battery printer keyboard camera telephone
insurance lawyer accounting parking festival carnival holiday camping fishing climbing
"""

FORMS = ["{}.test", "www.{}.test", "the{}.test", "{}-online.test", "my{}24.test", "{}s.test"]
PATHS = ["/", "/en/1234", "/de/567.html", "/index.html"]


def labelled_urls(spark: SparkSession) -> DataFrame:
    """Rows of (url, blocked): every word in every form, with the paths taken in turn."""
    rows = []
    for blocked, words in ((True, BLOCKED.split()), (False, ALLOWED.split())):
        hosts = [form.format(word) for word in words for form in FORMS]
        rows += [(f"https://{host}{PATHS[i % len(PATHS)]}", blocked) for i, host in enumerate(hosts)]
    return spark.createDataFrame(rows, "url string, blocked boolean")
