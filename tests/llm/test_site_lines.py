"""Site boilerplate against counts worked in plain Python."""

from halfstep.llm.site_lines import without_boilerplate


def test_common_lines_go(spark):
    rows = [(k, f"https://User@Shop.example/{k}", f"<nav>Menu</nav><p>Item <b>{k}</b></p><script>var x = '<p>';</script><p>Menu</p>" + ("<p>Sale</p>" if k % 5 == 0 else "")) for k in range(20)]
    rows += [(100, "http://small.example", "<p>Menu</p>"), (101, None, "<p>Menu</p>"), (102, "https://shop.example:80/x", None), (None, "no address", "a<br>b"), (104, "https://shop.example/e", "")]
    got = {r.page_id: r for r in without_boilerplate(spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as lines"), ratio=0.3).collect()}
    assert len(got) == len(rows)
    assert (got[5].host, got[5].n_lines, got[5].n_dropped, got[5].text) == ("shop.example", 4, 2, "Item 5\nSale")
    assert got[100].text == "Menu" and got[101].text == "Menu" and got[102].text == "" and got[None].text == "a\nb" and got[104].n_lines == 0
    assert without_boilerplate(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
