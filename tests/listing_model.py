"""A plain-Python model of the listing parse, used to check the Spark jobs
line by line on small tables."""

from __future__ import annotations

import re
from collections import defaultdict

WS_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
            + "".join(chr(c) for c in range(0x2000, 0x200B))
            + "\u2028\u2029\u202f\u205f\u3000")
WS = "[" + re.escape(WS_CHARS) + "]"
LINE = re.compile(r'"(.+?)"' + WS + r"+\((\d{4})\)(?:" + WS + r"+\{(.+?)\})?" + WS
                  + r"+(\d{4}(?:-\?{4})?)")
EPISODE = re.compile(r"(.+?)" + WS + r"+\(#(\d+\.\d+)\)")
SKIP = ("CRC", "Copyright", "http", "MOVIES LIST", "=", "-")


def encodings(rows):
    stats = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        s = stats[r["file_name"]]
        s[0] += 1
        if any(b >= 0x80 for b in r["raw"]):
            s[1] += 1
            try:
                bytes(r["raw"]).decode("utf-8")
                s[2] += 1
            except UnicodeDecodeError:
                pass
    out = {}
    for f, (n, na, ok) in stats.items():
        share = ok / na if na else None
        enc = "ascii" if na == 0 else ("utf-8" if share > 0.5 else "latin-1")
        out[f] = (enc, n, na, share)
    return out


def decode(raw: bytes, enc: str) -> str:
    return raw.decode("latin-1") if enc == "latin-1" else raw.decode("utf-8", errors="replace")


def parse(rows):
    """rows: dicts with line_key, file_name, line_no, raw. Returns one dict
    per row, in listing order, with the parse outcome and dense ids."""
    enc = encodings(rows)
    out = []
    movie_id = episode_id = 0
    for r in sorted(rows, key=lambda r: (r["file_name"], r["line_no"], r["line_key"])):
        value = decode(bytes(r["raw"]), enc[r["file_name"]][0])
        line = value.strip(WS_CHARS)
        rec = dict(line_key=r["line_key"], file_name=r["file_name"], line_no=r["line_no"],
                   value=value, line=line, skipped=(not line) or line.startswith(SKIP),
                   accepted=False, has_episode=False)
        if not rec["skipped"]:
            m = LINE.fullmatch(line)
            if m:
                movie_id += 1
                rec.update(accepted=True, title=m.group(1), release_year=int(m.group(2)),
                           episode_info=m.group(3), tail=m.group(4), movie_id=movie_id)
                if m.group(3):
                    e = EPISODE.match(m.group(3))
                    if e:
                        episode_id += 1
                        rec.update(has_episode=True, episode_title=e.group(1),
                                   episode_number=e.group(2), episode_id=episode_id)
        out.append(rec)
    return out
