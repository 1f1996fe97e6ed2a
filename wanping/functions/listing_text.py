"""Broker listing text fields to typed values, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wanping import constants as K
from wanping.functions.text import bind, first_number, int_before, parse_number, strip_ws


def age_years(age_text: Column) -> Column:
    """`12.5年` or `12.5` to 12.5; anything non-numeric gives NULL."""
    return parse_number(strip_ws(F.replace(age_text, F.lit("年"), F.lit(""))))


def is_unknown_age(age_text: Column) -> Column:
    """True for the pre-sale and missing markers `預售` and `--`."""
    return F.coalesce(F.replace(age_text, F.lit("年"), F.lit("")).isin("預售", "--"), F.lit(False))


def layout_counts_a(layout: Column) -> dict:
    """Broker A layout: integer before 房 廳 衛 室, missing parts 0."""
    return {
        "rooms": F.coalesce(int_before(layout, "房"), F.lit(0)),
        "halls": F.coalesce(int_before(layout, "廳"), F.lit(0)),
        "bathrooms": F.coalesce(int_before(layout, "衛"), F.lit(0)),
        "extra_rooms": F.coalesce(int_before(layout, "室"), F.lit(0)),
    }


def layout_counts_b(layout: Column) -> dict:
    """Broker B layout: rooms need N房(室); missing parts NULL; extra rooms copy rooms."""
    rooms = int_before(layout, "房\\(室\\)")
    return {
        "rooms": rooms,
        "halls": int_before(layout, "廳"),
        "bathrooms": int_before(layout, "衛"),
        "extra_rooms": rooms,
    }


def layout_counts_plain(layout: Column) -> dict:
    """A plain `3房2廳1衛` layout; missing parts NULL."""
    return {
        "rooms": int_before(layout, "房"),
        "halls": int_before(layout, "廳"),
        "bathrooms": int_before(layout, "衛"),
    }


def _signed_floor(g: Column) -> Column:
    """`B2` and `-2` to -2, `3` to 3."""
    digits = F.regexp_extract(g, "([0-9]+)$", 1).try_cast("int")
    return F.when(g.startswith("B") | g.startswith("-"), -digits).otherwise(digits)


# One floor or one range of floors, as most adverts state them. With so few digits, the number of floors is an int too.
_PLAIN_FLOORS = "^[B-]?[0-9]{1,9}(-[B-]?[0-9]{1,9})?樓?$"


def _plain_floor_set(floor_text: Column) -> Column:
    """floor_set_a of a text that matches _PLAIN_FLOORS, without splitting it."""
    text = F.translate(floor_text, "B樓", "-")
    ends = F.struct(*[F.regexp_extract(text, "^(-?[0-9]+)(?:-(-?[0-9]+))?$", i + 1).try_cast("int").alias(c) for i, c in enumerate("ab")])

    def of(e):
        low, high = F.least(e["a"], e["b"]), F.greatest(e["a"], e["b"])
        across = ((low <= 0) & (high >= 0)).cast("int")
        # Floor 0 does not exist: a range that ends there ends beside it, unless it holds nothing else.
        start = F.when((low == 0) & (high > 0) & e["b"].isNotNull(), 1).otherwise(low)
        top = F.when((high == 0) & (low < 0) & e["b"].isNotNull(), -1).otherwise(high)
        return F.struct(start.alias("start_floor"), top.alias("max_floor"),
                        F.when(e["b"].isNull(), 1).otherwise(high - low + 1 - across).alias("floor_span"))

    return bind(ends, of)


def floor_set_a(floor_text: Column) -> Column:
    """Broker A floor text to struct(start_floor, max_floor, floor_span).

    `樓` is removed and the text split on `,` or `、`. Each part is a floor
    (`3`, `B1`, `-1`) or a range (`4-5`, `B1-2`, `B2-B1`) whose floors are all
    covered, floor 0 skipped. Start is the lowest floor, max the highest and
    span the number of distinct floors. NULL or empty text gives 0, 0, 0;
    malformed text gives NULLs.
    """
    s = strip_ws(F.translate(F.replace(floor_text, F.lit("樓"), F.lit("")), "、", ","))
    parts = F.filter(F.transform(F.split(s, ","), lambda x: strip_ws(x)), lambda x: x != "")
    single = "^[B-]?[0-9]+$"
    ranged = "^[B-]?[0-9]+-[B-]?[0-9]+$"

    def expand(g):
        ends = F.struct(_signed_floor(F.regexp_extract(g, "^([B-]?[0-9]+)-", 1)).alias("a"),
                        _signed_floor(F.regexp_extract(g, "-([B-]?[0-9]+)$", 1)).alias("b"),
                        _signed_floor(g).alias("one"))

        def of(e):
            a, b, one = e["a"], e["b"], e["one"]

            def span(low, high):
                return F.struct(low.alias("low"), high.alias("high"))

            # The parts of a range below and above floor 0, which does not exist.
            low, high = F.least(a, b), F.greatest(a, b)
            sides = F.array(span(low, F.least(high, F.lit(-1))), span(F.greatest(low, F.lit(1)), high))
            return (
                F.when(g.rlike(single) & one.isNotNull(), F.array(span(one, one)))
                .when(g.rlike(ranged) & a.isNotNull() & b.isNotNull(), F.filter(sides, lambda x: x["low"] <= x["high"]))
            )

        return bind(ends, of)

    zero = F.struct(F.lit(0).alias("start_floor"), F.lit(0).alias("max_floor"), F.lit(0).alias("floor_span"))
    nulls = F.struct(F.lit(None).cast("int").alias("start_floor"), F.lit(None).cast("int").alias("max_floor"),
                     F.lit(None).cast("int").alias("floor_span"))

    def summarise(groups):
        bad = F.exists(groups, lambda v: v.isNull())

        def of(spans):
            # In order of their low ends, each span adds the floors above all earlier ones.
            begin = F.struct(F.lit(-1 << 40).alias("top"), F.lit(0).cast("long").alias("n"))

            def add(state, x):
                new = x["high"] - F.greatest(x["low"].cast("long") - 1, state["top"])
                return F.struct(F.greatest(state["top"], x["high"].cast("long")).alias("top"),
                                (state["n"] + F.greatest(new, F.lit(0).cast("long"))).alias("n"))

            total = F.aggregate(spans, begin, add, lambda state: state["n"])
            found = F.struct(F.array_min(F.transform(spans, lambda x: x["low"])).alias("start_floor"),
                             F.array_max(F.transform(spans, lambda x: x["high"])).alias("max_floor"),
                             total.cast("int").alias("floor_span"))
            return F.when(bad, nulls).when(F.size(spans) == 0, zero).otherwise(found)

        return bind(F.sort_array(F.flatten(groups)), of)

    return (F.when(floor_text.isNull(), zero)
            .when(floor_text.rlike(_PLAIN_FLOORS), _plain_floor_set(floor_text))
            .otherwise(bind(F.transform(parts, expand), summarise)))


def floor_range_b(floor_text: Column, sentinel: str = "19/19樓") -> Column:
    """Broker B `a-b/N樓` text to struct(has_extended, total_floors, start_floor,
    max_floor, floor_span).

    The total comes from `/N樓`; before the slash `Ba-b`, `a-b`, `Ba` or `a`
    (Bn is -n). A top above the total sets has_extended and is capped. The
    span is top - start + 1. The sentinel text gives all NULLs but has_extended 0.
    """
    total_t = F.regexp_extract(floor_text, "/([0-9]+)樓", 1)
    head = F.substring_index(floor_text, "/", 1)
    # Groups of `^(B?)(digits)(-(digits))?$`: basement mark, first floor, top.
    pattern = "^(B?)([0-9]+)(-([0-9]+))?$"
    parsed = F.struct(
        F.when(total_t != "", total_t.try_cast("int")).alias("total"),
        (F.regexp_extract(head, pattern, 0) != "").alias("ok"),
        (F.regexp_extract(head, pattern, 1) == "B").alias("basement"),
        F.regexp_extract(head, pattern, 2).try_cast("int").alias("first"),
        F.regexp_extract(head, pattern, 4).alias("top_t"),
        (F.instr(floor_text, "/") > 0).alias("has_slash"),
    )
    null_int = F.lit(None).cast("int")

    def of(p):
        total = p["total"]
        ranged = p["top_t"] != ""
        first = F.when(p["basement"], -p["first"]).otherwise(p["first"])
        start = F.when(p["has_slash"] & p["ok"], first)
        top = F.when(p["has_slash"] & p["ok"], F.when(ranged, p["top_t"].try_cast("int")).otherwise(first))
        extended = F.when(top.isNotNull() & total.isNotNull() & (top > total), 1).otherwise(0)
        capped = F.when(extended == 1, total).otherwise(top)
        return F.struct(extended.cast("int").alias("has_extended"), total.alias("total_floors"),
                        start.alias("start_floor"), capped.alias("max_floor"),
                        (capped - start + F.lit(1)).cast("int").alias("floor_span"))

    is_sentinel = F.coalesce(floor_text == F.lit(sentinel), F.lit(False))
    return F.when(
        is_sentinel,
        F.struct(F.lit(0).alias("has_extended"), null_int.alias("total_floors"), null_int.alias("start_floor"),
                 null_int.alias("max_floor"), null_int.alias("floor_span")),
    ).otherwise(bind(parsed, of))


def area_ping(area_text: Column) -> Column:
    """First number in the area text (`25.36坪` gives 25.36), else NULL."""
    return first_number(area_text)


def split_address(address: Column) -> tuple[Column, Column]:
    """(district, street): the first district, in code order, found in the
    trimmed address, and the address without it. No match gives '' and the
    trimmed address."""
    parts = address_parts(address)
    return parts["district"], parts["street"]


def address_parts(address: Column) -> Column:
    """struct(district, street) of split_address, each part computed once."""
    names = F.array(*[F.lit(d) for d in K.DISTRICTS])

    def of(a):
        hit = F.get(F.filter(names, lambda n: F.instr(a, n) > 0), 0)
        return bind(hit, lambda h: F.struct(
            F.coalesce(h, F.lit("")).alias("district"),
            F.when(h.isNotNull(), strip_ws(F.replace(a, h, F.lit("")))).otherwise(a).alias("street")))

    return F.when(address.isNotNull(), bind(strip_ws(address), of))


def classify_type_b(type_text: Column, title: Column) -> Column:
    """First of 透天 華廈 套房 大樓 公寓 in type + title; else 住宅 gives 大樓; else ''."""
    combined = F.concat_ws("", F.coalesce(type_text, F.lit("")), F.coalesce(title, F.lit("")))
    expr = None
    for word in K.TYPE_SEARCH_ORDER:
        cond = F.instr(combined, word) > 0
        expr = F.when(cond, F.lit(word)) if expr is None else expr.when(cond, F.lit(word))
    return expr.when(strip_ws(type_text) == "住宅", F.lit("大樓")).otherwise(F.lit(""))


def type_codes(type_text: Column) -> Column:
    """Broker A code list text (`['A', 'L']`) as an array of codes."""
    s = F.regexp_replace(F.regexp_replace(strip_ws(type_text), "^\\[+|\\]+$", ""), "['\\s]", "")
    return F.filter(F.split(s, ","), lambda x: x != "")


def decode_single_code(codes: Column) -> Column:
    """Type word when the list holds exactly one known code, else NULL."""
    mapping = F.create_map(*[x for k, v in K.TYPE_CODES.items() for x in (F.lit(k), F.lit(v))])
    return F.when(F.size(codes) == 1, F.try_element_at(mapping, codes[0]))


def roc_district_from_address(address: Column) -> Column:
    """Shortest text after 台北市 ending in 區, NULL if none."""
    found = F.regexp_extract(address, "台北市(.*?區)", 1)
    return F.when(found != "", found)
