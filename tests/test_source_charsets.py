"""Source files in two charsets."""

from __future__ import annotations

from tradeworks.sources.reports import scan_sources


def test_sources_in_either_charset_give_their_class(spark, tmp_path):
    # made-up source files for the test
    folder = tmp_path / "orders" / "src"
    folder.mkdir(parents=True)
    for name, charset in (("주문Test", "cp949"), ("수금Test", "utf-8"), ("PlainTest", "ascii")):
        text = f"package kr.shop;\n{'// 한국어 설명' if charset != 'ascii' else ''}\n@SpringBootTest class {name} {{}}"
        (folder / f"{charset}.java").write_bytes(text.encode(charset))
    found = {(r.service, r.class_fqn, r.kind) for r in scan_sources(spark, str(tmp_path)).collect()}
    service = "orders"
    assert found == {(service, f"kr.shop.{n}", "integration") for n in ("주문Test", "수금Test", "PlainTest")}
