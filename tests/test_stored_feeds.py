"""Stored pages and API responses of both brokers. All pages, adverts and numbers are made up for the tests."""

import json
from datetime import datetime

from wanping.operators import listings as L
from wanping.sources import feed_b_api as API
from wanping.sources.feed_a_pages import page_cards, read_cards

PAGES = "page_id bigint, kind string, district string, page_no int, url string, fetched_at timestamp, html string"


def card(n, link, parking="", price='<span class="price">1,280</span>'):
    return (f'<div id="buyHouseCard_{n}"><img src="x"><a href="{link}"><div><div class="big address"><span> 甲路 </span><b><span>5年</span></b>'
            f'<span>大樓</span></div></div><div class="house-info"><span>20坪</span><span>12坪</span><span>2房</span><span>3樓</span>'
            f'<span>more</span></div></a>{price}{parking}</div>')


def test_a_card_with_inner_elements_is_read_whole():
    cards = read_cards("<p>" + card(0, "/h/1") + card(7, "/h/2", "<span>(含車位價)</span>", "") + "</div><div id=other></div>")
    assert [c["card_pos"] for c in cards] == [1, 2]
    assert list(cards[0].values()) == [1, "甲路", "5年", "大樓", "20坪", "12坪", "2房", "3樓", "1,280", False, "/h/1"]
    assert cards[1]["price_text"] is None and cards[1]["with_parking"]
    assert read_cards(None) == read_cards("") == []


def test_parking_comes_from_the_newest_page_of_the_home(spark):
    sold = "<span>1,280萬 (含車位價)</span>"
    html = "".join([card(0, "/h/1"), card(1, "/h/2", sold), card(2, "/h/3", sold), card(3, "/h/4", sold), card(4, "/h/5", sold, "")])
    detail = '<div class="parking-info">坡道<b>平面 {}</b></div>'
    rows = [(1, "list", "甲", 1, "https://a.invalid/l?p=1", datetime(2026, 1, 1), html)]
    rows += [(i, "detail", "甲", None, f"https://a.invalid/h/{home}", datetime(2026, 1, day), detail.format(text))
             for i, home, day, text in [(2, 2, 3, "9個"), (3, 2, 4, "7個"), (4, 2, 4, "12個 3"), (5, 3, 1, ""), (6, 1, 1, "5個")]]
    got = {r["card_pos"]: (r["parking_space"], r["skipped"]) for r in page_cards(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {1: (0, None), 2: (12, None), 3: (None, "no_parking_number"), 4: (None, "missing_detail_page"),
                   5: (None, "missing_element")}


def test_api_numbers_may_be_text(spark):
    items = [{"objName": " 甲 ", "price": " 12.5 ", "salePrice": "洽詢", "lon": 121, "zipCode": 104, "age": "3"}, 5, None,
             {"objName": None, "style": "店面", "price": 1e3}, {}]
    bodies = [json.dumps({"data": {"buyHouseListDatas": items}}), "{broken", "[]", json.dumps({"data": {"buyHouseListDatas": None}}), ""]
    df = spark.createDataFrame([(i, "甲", b) for i, b in enumerate(bodies)], "response_id bigint, district string, body string")
    got = [tuple(r)[1:] for r in API.api_items(df, (*API.FIELDS[:3], API.FIELDS[5], API.FIELDS[10], API.AGE)).orderBy("item_pos").collect()]
    assert got == [(1, "甲", " 甲 ", 12.5, None, 121.0, "104", 3.0), (4, "甲", None, 1000.0, None, None, None, None),
                   (5, "甲", None, None, None, None, None, None)]
    assert API.residential(API.api_items(df)).count() == 2


def test_every_page_row_meets_every_item_of_its_title(spark):
    pages = spark.range(30_000).selectExpr("id", "if(id % 3 > 0, 'common', concat('t', id % 50)) title")
    items = spark.range(90).selectExpr("id item", "if(id < 40, 'common', concat('t', id)) name")
    pairs = L.join_spread(pages, items, "title", "name", "id")
    assert pairs.count() == pairs.select("id", "item").distinct().count() == 20_000 * 40 + 200 * 10
    assert L.join_spread(pages.limit(0), items, "title", "name", "id").count() == 0


def test_merged_pairs_take_values_from_the_item_and_must_be_whole(spark):
    page = {"listing_id": 1, "title": "好宅", "district": "大安區", "street": "甲路", "latitude": None, "longitude": None, "house_age": None,
            "building_area": 20.0, "total_price": None, "parking_space": 0, "rooms": 2, "halls": 1, "bathrooms": 1}
    schema = ("listing_id bigint, title string, district string, street string, latitude double, longitude double, house_age double, "
              "building_area double, total_price double, parking_space int, rooms int, halls int, bathrooms int")
    rows = [page, page, page | {"rooms": 11}, page | {"halls": None}, page | {"title": "好店面"}, page | {"title": None}]
    items = [("好宅", 25.0, 121.0, 3.0, 1500.9, "私有"), ("好宅", 25.0, 121.0, 4.0, None, "無"), ("好宅", None, 121.0, 4.0, 9.0, "無"),
             ("好宅", 25.0, 121.0, -1.0, 9.0, "無"), ("好宅", 25.0, float("nan"), 3.0, 9.0, "無"), ("好店面", 25.0, 121.0, 3.0, 9.0, "無")]
    got = L.merge_by_title(spark.createDataFrame([tuple(r.values()) for r in rows], schema), spark.createDataFrame(
        items, "obj_name string, lat double, lon double, age double, sale_price double, parking string"))
    assert sorted((r["house_age"], r["total_price"], r["parking_space"]) for r in got.collect()) == [(3.0, 1500, 1)] * 2 + [(4.0, 0, 0)] * 2


def saved(*slots, cards=""):
    return f'<html><script id="__NUXT_DATA__" type="application/json">{json.dumps(slots)}</script>{cards}</html>'


SECTION = '<section class="item new"><p class="objName"> 乙宅 </p><p class="price">1,105萬</p></section><section class="item"></section>'


def _saved_pages(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, district string, page_no int, fetched_at timestamp, html string")
