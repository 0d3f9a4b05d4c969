from pyspark.sql import functions as F

from salesgrid.llm.reputation import Rule, judge_urls, page_verdicts, poor_page


def judged(spark, urls, bad, **options):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    return {r.page_id: r for r in judge_urls(pages, bad, **options).collect()}


def test_hosts_paths_and_the_longest_rule(spark):
    urls = [
        "http://News.Example.NET/en/1?x=/de/", "https://example.net/de/1", "http://example.net?a", "http://badexample.com/de/",
        "http://a.example.com/de/x#y", "http://a.org/fr/", "no scheme", None, "", "x://h/p?u=http://z.net/",
    ]
    out = judged(spark, urls, F.lit(False))
    assert [(out[i].host, out[i].path, out[i].rule, out[i].verdict) for i in range(len(urls))] == [
        ("news.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/de/1", "net/", "block"),
        ("example.net", "", None, "allow"), ("badexample.com", "/de/", None, "allow"),
        ("a.example.com", "/de/x", "example.com/de/", "block"), ("a.org", "/fr/", "org/fr/", "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("h", "/p", None, "allow"),
    ]


def test_a_small_host_is_judged_by_its_domain(spark):
    bad_domain = [f"http://h{i}.bad.com/{j}" for i in range(20) for j in range(10)]
    good_domain = [f"http://h{i}.good.com/{j}" for i in range(20) for j in range(10)]
    one_each = ["http://new.bad.com/bad", "http://new.good.com/bad"]
    out = judged(spark, bad_domain + good_domain + one_each, F.col("url").rlike("bad[.]com/[1-9]|/bad"), rules=())
    rate = {r.host: r.bad_rate for r in out.values()}
    assert rate["new.bad.com"] > 0.8 > rate["new.good.com"]
    assert all(r.verdict == "block" for r in out.values() if r.host == "h3.bad.com")
    assert all(r.verdict == "allow" for r in out.values() if r.host == "h3.good.com")


def test_sites_under_a_suffix_of_two_labels_are_apart(spark):
    urls = [f"http://h{i}.{site}.co.uk/{j}" for site in ("bad", "good") for i in range(20) for j in range(10)]
    out = judged(spark, [*urls, "http://new.bad.co.uk/bad", "http://new.good.co.uk/bad"], F.col("url").rlike("bad[.]co[.]uk/[1-9]|/bad"), rules=())
    rate = {r.host: r.bad_rate for r in out.values()}
    assert rate["new.bad.co.uk"] > 0.8 > rate["new.good.co.uk"]


def test_unlabelled_and_empty_tables(spark):
    assert judged(spark, ["http://a.com/"], F.lit(None).cast("boolean"), rules=[Rule("com", "/", "block")])[0].rule == "com/"
    assert judged(spark, ["http://a.com/"], F.lit(None).cast("boolean"), rules=())[0].verdict == "allow"
    assert judged(spark, [], F.lit(True)) == {}


def test_junk_pages(spark):
    """Made-up pages, some of them junk."""
    text = "A page about rivers, with a few words that hardly ever come back and no shouting."
    pages = [
        f"<p class='##%%@@||'>{text}</p><script>a = {{}} && {{}} || {{}};</script>", "<p>De%%% eux*** ouier### onaiaux%%%</p>", "<b>BUY NOW</b> CHEAP",
        "<p>" + "again and " * 50, "<html><!-- empty --></html>", "", None, f"<style>p{{}}</style>{text} {text} C&A + 5 %",
    ]
    table = spark.createDataFrame(list(enumerate(pages)), "id int, html string")
    assert [r[0] for r in table.orderBy("id").select(poor_page(F.col("html"))).collect()] == [False, True, True, True, True, True, None, False]


def test_every_page_is_judged_once(spark, smallest):
    pages = spark.read.parquet(f"{smallest}/pages.parquet")
    out = page_verdicts(spark, smallest)
    assert out.count() == pages.count() == out.select("page_id").distinct().count()
    assert out.where("verdict not in ('allow', 'block')").isEmpty()
