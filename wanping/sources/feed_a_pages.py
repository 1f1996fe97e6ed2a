"""Stored broker A pages: listing cards, and the parking told on each home's own page."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wanping.session import ship_package
from wanping.sources.html import of_class, parse, text_of

# Fields of a card: the first spans of its elements of class address and house-info, and the price.
ADDRESS = ("road", "age_text", "type_text")
HOUSE = ("area_text", "main_area_text", "layout_text", "floor_text")
CARD_FIELDS = (*ADDRESS, *HOUSE, "price_text")


def read_cards(html: str | None) -> list[dict]:
    """The cards of a list page in order; a field that a card lacks is None."""
    cards = [e for e in parse(html).iter("div") if e.get("id", "").startswith("buyHouseCard_")]
    out = []
    for place, card in enumerate(cards, start=1):
        found: dict = {"card_pos": place}
        for part, names in (("address", ADDRESS), ("house-info", HOUSE)):
            inside = of_class(card, part)
            spans = [text_of(s) for s in inside.iter("span")] if inside is not None else []
            found |= dict(zip(names, spans + [None] * len(names)))
        spans = list(card.iter("span"))
        found["price_text"] = text_of(next((s for s in spans if "price" in s.get("class", "").split()), None))
        found["with_parking"] = any("(含車位價)" in text_of(s) for s in spans)
        found["link"] = next((a.get("href") for a in card.iter("a") if a.get("href")), None)
        out.append(found)
    return out


def read_parking(html: str | None) -> int | None:
    """The first whole number in the parking line of a home's page."""
    number = re.search("[0-9]+", text_of(of_class(parse(html), "parking-info")) or "")
    return int(number[0]) if number else None


def page_cards(pages: DataFrame) -> DataFrame:
    """Every card of the list pages, with `skipped`: why it is unusable, NULL if it is complete.

    A card sold with parking takes the number of spaces from the page it links to: the one fetched last, then the one
    with the highest page_id. Only these cards are matched with pages, by the path of the address.
    """
    ship_package(pages.sparkSession)
    fields = ", ".join(f"{f}: string" for f in CARD_FIELDS)
    cards_of = F.udf(read_cards, f"array<struct<card_pos: int, {fields}, with_parking: boolean, link: string>>", useArrow=True)
    parking_of = F.udf(read_parking, "int", useArrow=True)
    cards = pages.where(F.col("kind") == "list").select("page_id", "district", F.inline(cards_of("html")))
    path = F.regexp_replace("url", "^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*", "")
    details = pages.where(F.col("kind") == "detail").groupBy(path.alias("path")).agg(
        F.max_by("html", F.struct("fetched_at", "page_id")).alias("html")).select(
        "path", F.lit(True).alias("stored"), parking_of("html").alias("spaces"))
    matched = cards.withColumn("path", F.when(F.col("with_parking"), F.col("link"))).join(details, "path", "left")
    incomplete = F.exists(F.array(*CARD_FIELDS), lambda x: x.isNull())
    skipped = (F.when(incomplete, "missing_element")
               .when(F.col("with_parking") & F.col("stored").isNull(), "missing_detail_page")
               .when(F.col("with_parking") & F.col("spaces").isNull(), "no_parking_number"))
    return matched.select("page_id", "card_pos", "district", *CARD_FIELDS,
                          F.when(F.col("with_parking"), F.col("spaces")).otherwise(0).alias("parking_space"), skipped.alias("skipped"))
