"""Cell addressing of booking pages: sibling tables, direct rows, td cells, decoded text."""

import datetime as dt
from random import Random

import pytest

from custodia.operators import page_cells
from custodia.operators.page_cells import extract_cells_from_html
from custodia.plans import parsing
from custodia.schemas import FETCHES

# A made-up page in the lookup's layout; all values are invented for the test.
PAGE = """<html><body>
<table>
<tr><th>ID</th><th>Name</th><th>Born</th><th>Race</th><th>Sex</th><th>Height</th><th>Weight</th></tr>
<tr><td>2024-0105001</td><td><b>SAMPLE, ALEX</b>&nbsp;</td><td>3/5/1990</td><td>R0</td><td>S0</td><td>511</td><td>180</td></tr>
</table>
<table>
<tr><th>Booked</th><th>Housing</th><th>Visiting</th><th>Bail</th></tr>
<tr><td>01/05/2024</td><td>DIV1</td><td>Monday,<br>
9am-1pm</td><td>25,000</td></tr>
<tr><th>Charges</th></tr>
<tr><td>S1<br>
SAMPLE CHARGE<br>
S1</td></tr>
</table>
<table>
<tr><th>Next court date</th><th>Courthouse</th></tr>
<tr><td>01/12/2024</td><td>Court 1,&nbsp;Room 2</td></tr>
</table>
</body></html>"""


def test_representative_page():
    cells = extract_cells_from_html(PAGE)
    assert cells["missing"] is None
    assert cells["id"] == "2024-0105001"
    assert cells["name"] == "SAMPLE, ALEX\xa0"
    assert cells["height"] == "511"
    assert cells["visiting_information"] == "Monday,\n9am-1pm"
    assert cells["charges"] == "S1\nSAMPLE CHARGE\nS1"
    assert cells["courthouse_location"] == "Court 1,\xa0Room 2"


def test_tbody_rows_do_not_count():
    page = PAGE.replace("<table>\n<tr><th>ID", "<table><tbody>\n<tr><th>ID", 1).replace("</tr>\n</table>", "</tr>\n</tbody></table>", 1)
    assert extract_cells_from_html(page)["missing"] == "id"


def test_missing_table_and_maintenance_page():
    third = PAGE.index("<table>\n<tr><th>Next")
    assert extract_cells_from_html(PAGE[:third] + "</body></html>")["missing"] == "next_court_date"
    assert extract_cells_from_html("<html><body><p>Down for maintenance</p></body></html>")["missing"] == "id"
    assert extract_cells_from_html(None)["missing"] == "page"


def test_extra_cell_and_br_without_newline():
    page = PAGE.replace("<td>180</td></tr>", "<td>180</td><td>extra</td></tr>").replace("Monday,<br>\n9am", "a<br>b")
    cells = extract_cells_from_html(page)
    assert cells["weight"] == "180"
    assert cells["visiting_information"] == "ab-1pm"


def test_entities_and_comments():
    page = PAGE.replace("R0", "O&#39;B &amp; C<!-- note -->")
    assert extract_cells_from_html(page)["race"] == "O'B & C"


def test_quoted_bracket_in_a_tag():
    page = PAGE.replace("<td>180</td>", '<td title="a>b">180</td>')
    assert extract_cells_from_html(page) == extract_cells_from_html(PAGE)


def test_table_closes_an_open_paragraph():
    assert extract_cells_from_html(PAGE.replace("<table>", "<p><table>", 1)) == extract_cells_from_html(PAGE)


def test_script_text_belongs_to_its_cell():
    page = PAGE.replace("<td>180</td>", "<td><script>a&amp;<b</script>180</td>")
    assert extract_cells_from_html(page)["weight"] == "a&amp;<b180"


def test_page_cut_off_within_a_tag():
    assert extract_cells_from_html(PAGE + "<a " + 'b="c" ' * 2000) == extract_cells_from_html(PAGE)


def test_plain_pages_need_no_tree(monkeypatch):
    want = extract_cells_from_html(PAGE)
    monkeypatch.setattr(page_cells, "_parse", None)
    assert extract_cells_from_html(PAGE) == want and want["name"] == "SAMPLE, ALEX\xa0"


def test_damaged_pages_read_the_same_with_and_without_a_tree():
    # Made-up damage to the made-up page.
    random, empty = Random(4), dict.fromkeys(page_cells.RAW_FIELDS)
    parts = """<td> </td> <p> </p> <table> </table> <tr> </tr> <!-- --> <th> </th> <b> </b> <br/> <tbody> </tbody> &amp &am ; < > <script> </script> " ' = <td/>""".split()
    plain = 0
    for _ in range(3000):
        page = PAGE
        for _ in range(random.randrange(1, 4)):
            place = page.find("<", random.randrange(len(page) - 8))
            page = page[:place] + random.choice(parts) + page[place + random.choice([0, 0, 4, 5]):]
        plain += page_cells._PLAIN_PAGE.match(page) is not None
        assert extract_cells_from_html(page) == page_cells._cells_by_tree(page, empty), page
    assert 100 < plain < 2900


@pytest.mark.parametrize("job", [parsing.split_multiline, parsing.parse_weight, parsing.extract_page_fields, parsing.flatten_multiline, parsing.split_charges])
def test_jobs_parse_each_page_once(spark, tmp_path, job):
    at = dt.datetime(2024, 1, 6, tzinfo=dt.timezone.utc)
    capture = {"fetch_id": 1, "source": "intake", "requested_id": "2024-0105001", "http_status": 200, "fetched_at": at, "archived_at": at, "html": PAGE}
    spark.createDataFrame([tuple(capture[name] for name in FETCHES.fieldNames())], FETCHES).write.parquet(f"{tmp_path}/fetches.parquet")
    rows = job(spark, str(tmp_path))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert rows.count() == 1
    assert plan.count("ArrowEvalPython") == 1
