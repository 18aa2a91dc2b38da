import pytest
from pyspark.sql import functions as F

from notice_lake.functions.markup import plain, tidy

TIDY = {
    "&quot;2026&quot; &#44277;&#xACE0;": '"2026" 공고',
    "<i>강조</i> 1 &lt; 2": "<i>강조</i> 1 < 2",
    " first<BR >second<br/>third ": "first\nsecond\nthird",
    None: "",
}
PLAIN = {
    "<div>지원 대상</div><div>중소기업</div>": "지원 대상\n\n중소기업",
    'one<div id="k">two': "onetwo",
    "limit &lt;b&gt;10&lt;/b&gt; won": "limit 10 won",
    "top\r\n \t \x0b  end\u2028": "top\n\nend",
    "<li>x</li><style>p { }</style>": "x\np { }",
    "a<br><br><br><br>b": "a\n\nb",
    "": "",
    None: "",
}


@pytest.mark.parametrize(("function", "expected"), [(tidy, TIDY), (plain, PLAIN)])
def test_cleaned_text(spark, function, expected):
    texts = spark.createDataFrame([(text,) for text in expected], "text string")
    assert {r.text: r.clean for r in texts.select("text", function(F.col("text")).alias("clean")).collect()} == expected
