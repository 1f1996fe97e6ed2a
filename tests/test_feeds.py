import json
import os

import pytest
from wanping.sources import feed_a as A

# Made-up stored pages in the broker B layouts.
PAGE_EMBEDDED = ('<html><body><script id="__NUXT_DATA__" type="application/json">'
                 '[{"buyHouseListDatas":1,"cnts":25},[2,6],{"sn":3,"mainArea":4,"floorTotal":5},"AB12",25.5,12,'
                 '"not an object"]</script><nav><a href="?page=1">1</a><a href="?page=7">7</a></nav></body></html>')
PAGE_CARDS = ('<html><body><section class="item"><span class="sn">CD34</span><h3> 溫馨2房 </h3>'
              '<p class="addr">大安區某路</p><p>大樓</p><p>2房(室)1廳1衛</p><p>10.5年</p><p>3/12樓</p>'
              '<p>權狀5.1坪</p><p>25.3坪</p><b class="price">1500萬</b></section>'
              '<section class="item"><h3></h3></section></body></html>')
PAGE_BROKEN = '<html><script id="__NUXT_DATA__">[1, 2,</script></html>'


def _pages(spark):
    return spark.createDataFrame(
        [(1, "大安區", 1, "u1", PAGE_EMBEDDED), (2, "大安區", 2, "u2", PAGE_CARDS), (3, "大安區", 3, "u3", PAGE_BROKEN)],
        "page_id bigint, district string, page_no int, url string, html string")


def test_feed_a_honours_total_count(spark):
    obj = {"address": "某路", "latitude": 25.0, "longitude": 121.5, "age": "10年", "areaBuilding": 20.0,
           "totalPrice": 1000.0, "isParking": True, "parking": ["a", "b"], "totalLayout": "2房1廳1衛",
           "addLayout": "", "totalfloor": "5樓", "floor": "3樓", "houselandtype": ["L"]}
    bodies = [(1, "大安區", json.dumps({"status": "ok", "content": {"totalCnt": 2, "object": [obj, obj, obj]}})),
              (2, "大安區", json.dumps({"status": "ok", "content": {"totalCnt": 5, "object": [obj]}})),
              (3, "大安區", json.dumps({"status": "ok", "content": {"totalCnt": None, "object": [obj]}})),
              (4, "大安區", "{not json")]
    df = spark.createDataFrame(bodies, "response_id bigint, district string, body string")
    rows = A.flatten_feed_a(df).collect()
    assert sorted((r["response_id"], r["item_pos"]) for r in rows) == [(1, 1), (1, 2), (2, 1)]
    assert rows[0]["parking_count"] == 2 and rows[0]["type_codes"] == ["L"]
    assert A.unparsable_count(df).first()["unparsable"] == 1
