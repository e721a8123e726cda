"""Reading real landed files: header alignment, code page, archives, workbooks, bad files.

Every file here is made up for the test.
"""

from __future__ import annotations

import io
import os
import zipfile

import pytest

HEADER_A = "Row ID|Order ID|Order Date|Ship Date|Customer ID|Product ID|Sales|Quantity|Discount|Profit|Product Name"
HEADER_B = " order id |row_id|Product-ID|customer id|sales|quantity|profit|order date|ship date|product name"


def _xlsx(rows: list[list[str | None]], shared: bool) -> bytes:
    strings: list[str] = []

    def cell(ref, v):
        if v is None:
            return ""
        if shared:
            strings.append(v)
            return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'

    body = "".join(
        f'<row r="{i + 1}">' + "".join(cell(f"{chr(65 + j)}{i + 1}", v) for j, v in enumerate(r))
        + "</row>" for i, r in enumerate(rows))
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="{rel}"><sheets>'
                   '<sheet name="S" sheetId="1" r:id="rId7"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{pkg}"><Relationship '
                   'Id="rId7" Type="x" Target="worksheets/data.xml"/></Relationships>')
        z.writestr("xl/worksheets/data.xml", f'<worksheet xmlns="{ns}"><sheetData>{body}'
                   '</sheetData></worksheet>')
        if shared:
            items = "".join(f"<si><t>{s}</t></si>" for s in strings)
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}">{items}</sst>')
    return buf.getvalue()


def _put(root, rel, data: bytes):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    root = str(tmp_path_factory.mktemp("landing"))
    a = [HEADER_A,
         "1|O1|05-01-2017|08-01-2017|C1|P1|10.5|2|0.1|1.25|Caf\xe9 \u201cDeluxe\u201d Chair",
         '2|O2|NA|null|C2|P2|7| |0|0|"Pen | Pencil ""Set"""',
         "3|O3|6-1-2017|7-1-2017||P3|1|1|0|0|"]
    _put(root, "in/2017/orders_a.csv", "\r\n".join(a).encode("cp1252"))
    b = [HEADER_B, "O4|4|P4|C4|20|1|2|10-01-2017|12-01-2017|Desk"]
    _put(root, "in/2017/sub/orders_b.CSV", "\n".join(b).encode("cp1252"))
    _put(root, "in/2017/sub/readme.txt", b"not an order file")
    _put(root, "in/2017/empty.csv", b"")
    book = _xlsx([["Row ID", "Order ID", "Product ID", "Sales", "Customer ID"],
                  ["5", "O5", "P5", "3.5", "C5"], ["6", "O6", "P6", None, "C6"]], shared=True)
    member_csv = "\r\n".join([HEADER_A, "7|O7|01-02-2017|02-02-2017|C7|P7|9|1|0|1|Lamp"])
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("orders_c.csv", member_csv.encode("cp1252"))
        z.writestr("nested/orders_d.xlsx", _xlsx([["Order ID", "Row ID"], ["O8", "8"]], False))
    _put(root, "in/2018/pack.zip", buf.getvalue())
    _put(root, "in/2018/pack_broken.zip", b"PK\x03\x04 broken archive bytes")
    _put(root, "in/2018/old.rar", b"Rar! not supported here")
    _put(root, "in/2018/orders_e.xlsx", book)
    _put(root, "in/2018/orders_bad.xlsx", b"not a workbook")
    return root


def _dated_xlsx():
    """A made-up workbook with one real date cell (style 1 shows day, month and year)."""
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    buf = io.BytesIO(_xlsx([["Order ID", "Order Date"], ["O9", "x"]], False))
    with zipfile.ZipFile(buf) as z:
        parts = {n: z.read(n) for n in z.namelist()}
    sheet = next(n for n in parts if "sheet" in n and n.endswith(".xml") and "rels" not in n)
    parts[sheet] = (f'<worksheet {main}><sheetData><row><c t="inlineStr"><is><t>Order ID</t></is></c>'
                    '<c t="inlineStr"><is><t>Order Date</t></is></c></row><row><c t="inlineStr"><is><t>O9</t></is></c>'
                    '<c s="1"><v>42740</v></c></row></sheetData></worksheet>').encode()
    parts["xl/styles.xml"] = (f'<styleSheet {main}><numFmts><numFmt numFmtId="170" formatCode="dd/mm/yyyy"/></numFmts>'
                              '<cellXfs><xf numFmtId="0"/><xf numFmtId="170"/></cellXfs></styleSheet>').encode()
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, data in parts.items():
            z.writestr(name, data)
    return out.getvalue()


def test_a_stopped_run_goes_on_after_its_finished_steps(spark, tmp_path, monkeypatch):
    """The made-up landing is read once, though the run stops twice."""
    from ordermill.plans import etl
    from ordermill.sinks.warehouse_store import CUSTOMER_MART, Warehouse

    _put(str(tmp_path), "in/a_2017-01.csv", "\n".join([HEADER_A, "1|O1|05-01-2017|08-01-2017|C1|P1|10.5|2|0.1|1.25|x"]).encode())
    started = []

    def counted(name, stop):
        work = getattr(etl, name)

        def step(*args, **kwargs):
            started.append(name)
            if stop and started.count(name) == 1:
                raise RuntimeError("stopped")
            return work(*args, **kwargs)
        monkeypatch.setattr(etl, name, step)

    for name, stop in (("audit_landed_files", False), ("clean_and_quarantine", False), ("load_into", True), ("publish_marts", True)):
        counted(name, stop)
    run = lambda: etl.run_order_etl(spark, str(tmp_path / "in"), str(tmp_path / "warehouse"))
    for _ in range(2):
        with pytest.raises(RuntimeError, match="stopped"):
            run()
    run()
    mart = Warehouse(spark, str(tmp_path / "warehouse")).read(CUSTOMER_MART)
    assert [r["total_sales"] for r in mart.collect()] == [10.5]
    assert started == ["audit_landed_files", "clean_and_quarantine", "load_into", "load_into", "publish_marts", "publish_marts"]
    run()
    assert started[6:] == ["audit_landed_files", "clean_and_quarantine", "load_into", "publish_marts"]
