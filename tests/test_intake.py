"""Booking files loaded once each; all files are made up for the test."""

import os

from millrace.plans import travel

HEADER = ",".join(travel.BOOKING_COLUMNS)
GOOD = '1,7,2024-01-01,10,Hotel,1,0,Completed,"A ""B"", \n C ",,2024-01-02'


def put(folder, kind, name, text):
    os.makedirs(f"{folder}/{kind}/{name}")
    with open(f"{folder}/{kind}/{name}/bookings.txt", "w", encoding="utf-8") as file:
        file.write(text)


def left(folder):
    return sorted(f for _, _, files in os.walk(folder) for f in files if f == "bookings.txt")


def test_files_load_once_if_they_pass(spark, tmp_path):
    inbox, root = f"{tmp_path}/in", f"{tmp_path}/job"
    put(inbox, "csv", "a", f"{HEADER}\n{GOOD}\n2,7,,5,hotel ,,,Completed,\"\",,2024-01-02\n")
    put(inbox, "csv", "repeated", f"{HEADER}\n{GOOD}\n{GOOD}\n")
    put(inbox, "csv", "unreadable", f"{HEADER}\n{GOOD.replace('1,7', '3,7').replace(',10,', ',ten,')}\n")
    put(inbox, "delimited", "a", '4|8|2024-01-01|3|Flight|2|1|Cancelled||"F|1"|2024-01-02\n')
    put(inbox, "delimited", "negative", "5|8|2024-01-01|3|Flight|-1|1|Cancelled|||2024-01-02\n")
    put(inbox, "json", "a", '{"booking_id": 6, "customer_id": 9, "amount": 0, "booking_type": " é", "booking_status": "Pending"}\n')
    found = {r.booking_id: r for r in travel.booking_file_intake(spark, inbox, root).collect()}
    assert {i: r.format for i, r in found.items()} == {1: "csv", 2: "csv", 4: "delimited", 6: "json"}
    assert (found[1].hotel_name, found[1].flight_number) == ('A "B", \n C ', None)
    assert (found[2].hotel_name, found[2].booking_type, found[2].booking_date) == ("", "hotel ", None)
    assert found[4].flight_number == "F|1" and found[6].booking_type == " é"
    assert left(inbox) == [] and len(left(f"{root}/archive")) == 6
    failures = {(r.source_file.split("/")[-2], r.check) for r in spark.read.parquet(f"{root}/failures").collect()}
    assert failures >= {("repeated", "booking_id_unique"), ("unreadable", "readable"), ("negative", "quantity_non_negative")}
    assert {name for name, _ in failures} == {"repeated", "unreadable", "negative"}

    assert travel.booking_file_intake(spark, inbox, root).count() == 4
    put(inbox, "json", "b", '{"booking_id": 6, "customer_id": 9, "amount": 1, "booking_status": "Pending"}\n')
    assert travel.booking_file_intake(spark, inbox, root).count() == 5


def test_nothing_arrived(spark, tmp_path):
    os.makedirs(f"{tmp_path}/in")
    assert travel.booking_file_intake(spark, f"{tmp_path}/in", f"{tmp_path}/job").count() == 0
