"""Synthetic workbooks, archives and JSON lines covering edge cases and malformed input."""

import re

from tests.support.workbooks import (
    SPREADSHEET_NS,
    make_sheet_xml,
    make_inline_rows_xml,
    make_workbook,
    make_zip,
)

_SHARED_STRINGS = [
    "<t>plain</t>",
    '<t xml:space="preserve">  padded </t>',
    '<r><t>rich</t></r><r><rPr><b/></rPr><t xml:space="preserve"> text</t></r>',
    "<t>東京</t><rPh><t>トウキョウ</t></rPh>",
    "<t/>",
    "<t>a &amp;lt; b_x0002_c_x005F_x0041_</t>",
    '<t xml:space="preserve"> </t>',
    "<t>null</t>",
    *[f"<t>word {number}</t>" for number in range(30)],
]
_SHARED_STRING_ROWS_XML = "".join(
    f'<row r="{n}" spans="1:2"><c r="A{n}" t="s"><v>{n - 1}</v></c>'
    f'<c r="B{n}" s="1"><v>0{n}</v></c></row>'
    for n in range(1, len(_SHARED_STRINGS) + 1)
)
_COMMON_ROWS_XML = (
    '<row r="2"><c r="B2" t="str"><f>A1&amp;"s"</f><v>saves</v></c><c r="C2" t="e"><v>#N/A</v></c>'
    '<c r="D2" s="3"/><c r="E2"><f t="shared" si="0"/><v>1.50</v></c><c r="F2" t="b"><v>1</v></c>'
    '</row><row r="3"/><row r="5"><c r="B5" t="inlineStr"><is><t></t></is></c>'
    '<c r="C5" t="inlineStr"><is><t xml:space="preserve"> &lt;&#233;&#x1F600;&amp;lt;\n</t>'
    '</is></c><c r="D5" t="inlineStr"><is><t>_x0001__x0002_E_x0003_</t></is></c>'
    '<c r="E5" t="s" s="1"><v>2</v></c><c r="K5"><v>11</v></c><c r="AB5"><v>28</v></c></row>'
)
_RARE_ROWS_XML = (
    "\n  <row>\n    <c><v>1</v></c> <c t='s'><v>1</v></c><!-- <c r=\"C1\"><v>9</v></c> -->\n"
    '<c s="1" r="E1"><v>5</v></c><c t="inlineStr"><is><r><t>in</t></r><r><t>line</t></r></is></c>'
    '</row><row r="4"><c r="A4" t="inlineStr"><is><t><![CDATA[<b> & </row>]]></t></is></c></row>'
    '<row><c t="inlineStr"><is><t>two\r\nlines</t></is></c><c><v/></c></row><row/>'
)
_PAYROLL_ROWS = [
    ["7", "c0ffee"],
    [
        "row_id",
        "full_name",
        "dob",
        "emp_start",
        "date",
        "emp_type",
        "hourly_rate",
        "position",
    ],
    *[
        [
            str(n),
            "Lee, Ann",
            "30000",
            "44000",
            str(45000 + n % 7),
            "CASUAL",
            "30.5",
            "CLERK",
        ]
        for n in range(12)
    ],
]
# The header extends past column J.
_WIDE_PAYROLL_ROWS = [
    [*_PAYROLL_ROWS[1][:7], *[None] * 4, "position"],
    ["1", "Wide, Bo", "30001.5", "n/a", "45000", "CONTRACT", "20", "CLERK"],
]


def _add_namespace_prefix(xml: str) -> str:
    return re.sub("<(/?)", r"<\1x:", xml).replace("xmlns=", "xmlns:x=")


_VALID_SHEET_XML = make_sheet_xml(make_inline_rows_xml(_PAYROLL_ROWS), "A1:H14")
_MIXED_WORKBOOK = make_workbook(
    {
        "shared": make_sheet_xml(_SHARED_STRING_ROWS_XML, "A1:B45"),
        "007": make_sheet_xml(_COMMON_ROWS_XML, "A1:AC6"),
        "measured": make_sheet_xml(_COMMON_ROWS_XML),
        "clipped": make_sheet_xml(_COMMON_ROWS_XML, "$C$2:$K$5"),
        "single": make_sheet_xml(_COMMON_ROWS_XML, "B2"),
        "prefixed": _add_namespace_prefix(make_sheet_xml(_SHARED_STRING_ROWS_XML)),
        "rare &amp; odd": make_sheet_xml(_RARE_ROWS_XML),
        "uncounted": make_sheet_xml(
            "<row><c><v>1</v></c><c><v>2</v></c></row>" * 20, "A1:B22"
        ),
        "utf-16": make_sheet_xml(make_inline_rows_xml([["é", "東"]] * 5)).encode(
            "utf-16"
        ),
        "empty": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData/></worksheet>',
        "blank": make_sheet_xml("", "A1"),
    },
    _SHARED_STRINGS,
)

WORKBOOKS = {
    "a/varied.xlsx": _MIXED_WORKBOOK,
    "a/payroll_2023.xlsx": make_workbook({"period_5": _VALID_SHEET_XML}),
    "b/payroll_2023.xlsx": make_workbook({"period_5": _VALID_SHEET_XML}),
    "b/wide.xlsx": make_workbook(
        {"wide": make_sheet_xml(make_inline_rows_xml(_WIDE_PAYROLL_ROWS))}
    ),
    "b/malformed.xlsx": make_workbook(
        {
            "first": _VALID_SHEET_XML,
            "second": _VALID_SHEET_XML[:-30],
            "third": _VALID_SHEET_XML,
        }
    ),
    "b/lost part.xlsx": make_workbook({"first": None, "second": _VALID_SHEET_XML}),
    "cut.xlsx": _MIXED_WORKBOOK[:500],
    "no sheets.xlsx": make_zip([("xl/workbook.xml", "<workbook/>")]),
    "~$lock.xlsx": b"locked",
    "b/UPPER.XLSX": _MIXED_WORKBOOK,
    "b/old.xlsx.bak": _MIXED_WORKBOOK,
    "b/..xlsx notes": b"notes",
}

_UPLOAD_ZIP = make_zip(
    [("data/", ""), ("b/wide.xlsx", b"superseded"), *WORKBOOKS.items()]
)
ARCHIVES = {
    "in/b.zip": _UPLOAD_ZIP,
    "in/a.zip": make_zip([("payroll.xlsx", WORKBOOKS["a/payroll_2023.xlsx"])]),
    "in/cut.zip": _UPLOAD_ZIP[:-40],
    "in/notes.zip": make_zip([("notes.txt", "none")]),
    "in/empty.zip": make_zip([]),
}

JSON_LINES = [
    '{"first_name":"Ann","last_name":"Lee","dob":"1990-02-03","wage":52000,'
    '"emp_start":"2024-12-01","days_employed":20}',
    r' { "first_name" : " é\"\\ ", "last_name":"$1", "wage":1.5e3, "emp_start":"2024-12-20" } ',
    '{"first_name":7,"last_name":null,"dob":"2023-02-29","wage":"52000","days_employed":"-007"}',
    '{"First_Name":"Ann","dob":"1990-2-3","emp_start":"2024-12-30 ","days_employed":3.0}',
    '{"wage":1,"wage":2.50,"days_employed":2147483648,"dob":"0000-01-01","emp_start":"2024-12-31"}',
    '{"days_employed":1e1,"wage":-0.0,"first_name":"x","first_name":null,"last_name":""}',
    '{"days_employed":"+5","wage":123456789012345678901234567890,"emp_start":"2025-01-01"}',
    '{"unit":"TBC","desk":{"unit":1,"unit":[2,{"a":"},"}]},"position":[1,2],"remote":false}',
    r'{"unit":1,"tags":[],"remote":true,"":0.1000000000000000055511,"nothing":null}',
    '{"department":"X"}',
    '{"wage":1e999,"first_name":["Ann"],\r\n\t"last_name":{"a":"Lee"},"days_employed":"5\\n"}',
    "{}",
    "{ }",
    "",
    "null",
    "17",
    '"text"',
    '[{"first_name":"Ann"}]',
    '{"first_name":"An',
    '{"first_name":"Ann"',
    '{"wage":1} trailing',
    '{"wage":1}{"wage":2}',
    '{"wage":1},{"seal":2}',
    '{"wage":1}]}',
    '{"wage":1,}',
    '{"wage":01}',
    '{"wage":NaN}',
    '{"tags":[1,]}',
    '{"desk":{"a":tru}}',
    '{"first_name":"tab\there"}',
    r'{"first_name":"\q"}',
    "{'wage':1}",
    "{wage:1}",
    '{"wage":1} // note',
]
