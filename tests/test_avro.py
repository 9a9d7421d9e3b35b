"""Avro records decoded by their writer's schema; all records are made up for the tests."""

import base64
import json
import struct

from millrace.functions.avro import decode_record

OLD = json.dumps({"type": "record", "name": "ad", "fields": [
    {"name": "ad_id", "type": "string"}, {"name": "timestamp", "type": {"type": "long", "logicalType": "timestamp-millis"}},
    {"name": "clicks", "type": ["null", "int"]}, {"name": "views", "type": "int"}, {"name": "cost", "type": "float"}]})
NEW = OLD.replace('{"name": "timestamp"', '{"name": "campaign_id", "type": ["null", "string"]}, {"name": "timestamp"')


def number(value):
    value = value << 1 ^ value >> 63
    out = b""
    while value > 0x7F:
        out, value = out + bytes([value & 0x7F | 0x80]), value >> 7
    return out + bytes([value])


def text(value):
    return number(len(value.encode())) + value.encode()


def ad(name, at, clicks, views, campaign=b""):
    shown = number(0) if clicks is None else number(1) + number(clicks)
    return text(name) + campaign + number(at) + shown + number(views) + struct.pack("<f", 0.5)


def test_records_of_two_schemas():
    assert decode_record(ad("é", -5, None, 300), OLD) == {"ad_id": "é", "timestamp": -5, "clicks": None, "views": 300, "cost": 0.5}
    assert decode_record(ad("a", 2**40, 3, 0, number(1) + text("c")), NEW)["campaign_id"] == "c"
    whole = ad("name", 1, 2, 3)
    assert all(decode_record(whole[:i], OLD) is None for i in range(len(whole)))
    assert decode_record(whole + b"\0", OLD) is decode_record(None, OLD) is decode_record(whole, None) is None
