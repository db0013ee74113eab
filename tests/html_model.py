"""An independent model of quote extraction: a tag scan with regular expressions."""

import html as htmllib
import re

TAG = re.compile(r"<(/?)([A-Za-z][^\s/>]*)([^>]*)>")
CLASS = re.compile(r"""class\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def brute_price_text(page):
    """Tag scan with regular expressions: an independent take on the extraction."""
    if page is None:
        return None
    pos = 0
    for m in TAG.finditer(page):
        if m.group(1):
            continue
        c = CLASS.search(m.group(3))
        if not c or "instrument-price" not in (c.group(1) or c.group(2) or c.group(3) or "").split():
            continue
        name, depth, start = m.group(2).lower(), 1, m.end()
        if m.group(3).rstrip().endswith("/"):
            return ""
        text_end = len(page)
        for t in TAG.finditer(page, start):
            if t.group(2).lower() != name:
                continue
            depth += -1 if t.group(1) else 1
            if depth == 0:
                text_end = t.start()
                break
        inner = TAG.sub("", page[start:text_end])
        return htmllib.unescape(inner).strip()
    return None
