"""URL filter: block and allow lists in a trie of host labels and path segments.

The trie starts at the top-level label, goes down the host from right to left
and on into the path.  A url takes the verdict of the deepest rule on its way:
more host labels win over fewer, then the longer path.  The trie is broadcast;
:class:`RuleTrie` refuses more than ``MAX_RULES`` rules, which bounds its size.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from gridspread.llm.frames import derive

MAX_RULES = 1_000_000
ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host (ASCII letters in lower case) and path of a url.

    The host follows the first ``://`` and ends at ``/``, ``?``, ``#`` or the
    end; the path goes on to ``?``, ``#`` or the end.  Null, or a text without
    ``://``, gives two empty strings.
    """
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(ASCII_LOWER), slash + path


class _Node:
    __slots__ = ("children", "endings")

    def __init__(self):
        self.children: dict[str, _Node] = {}
        self.endings: dict[str, tuple[str, str]] = {}


class RuleTrie:
    """Rules ``(verdict, host, path)``, looked up by longest match.

    A rule fits its host and all subdomains when the url's path starts with the
    rule's path; an empty host fits every url.  Of two equal rules the later one
    counts.
    """

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self.root = (_Node(), {})
        for n, (verdict, host, path) in enumerate(rules):
            if n >= MAX_RULES:
                raise ValueError(f"more than {MAX_RULES} url rules can't be broadcast")
            paths, labels = self.root
            for label in reversed(host.translate(ASCII_LOWER).split(".") if host else []):
                paths, labels = labels.setdefault(label, (_Node(), {}))
            *segments, last = path.split("/")
            for segment in segments:
                paths = paths.children.setdefault(segment, _Node())
            paths.endings[last] = (host + path, verdict)

    @staticmethod
    def _longest_path(node: _Node, segments: list[str]) -> tuple[str, str] | None:
        best = None
        for segment in segments:
            # the last piece of a rule's path may end inside a segment
            fitting = [e for e in node.endings if segment.startswith(e)]
            if fitting:
                best = node.endings[max(fitting, key=len)]
            node = node.children.get(segment)
            if node is None:
                break
        return best

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """``(rule, verdict)`` of the longest fitting rule, or None."""
        segments = path.split("/")
        paths, labels = self.root
        best = self._longest_path(paths, segments)
        for label in reversed(host.split(".")):
            if label not in labels:
                break
            paths, labels = labels[label]
            best = self._longest_path(paths, segments) or best
        return best


def judge_urls(df: DataFrame, rules: Iterable[tuple[str, str, str]], url: str = "url",
               name: str = "judged", default: str = "allow", keep: list[str] | None = None) -> DataFrame:
    """Adds a struct ``name`` of host, path, rule and verdict to every row.

    ``rule`` is null and ``verdict`` is ``default`` where no rule fits, which
    includes null urls and texts that are no url.  Repeated rows are judged
    one by one; an empty table gives an empty table.
    """
    trie = df.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    def prepare():
        def judge(urls):
            out = []
            for host, path in map(split_url, urls):
                rule, verdict = trie.value.match(host, path) or (None, default)
                out.append((host, path, rule, verdict))
            return out
        return judge

    return derive(df, [url], name, "host string, path string, rule string, verdict string", prepare, keep)
