"""Deep-shallow sorting of strings with long common prefixes."""

from __future__ import annotations

#: Bytes that quicksort compares at once, and the depth to which it sorts.
CHUNK, SHALLOW = 8, 32


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def blind_trie(strings: list[bytes], members: list[int]) -> list[int]:
    """Order ``members`` by a trie whose nodes know only the place where their strings part.

    A string goes down the trie without comparing what nodes skip, and is then
    compared once with the leaf where it ends. A node is [place, children by
    byte, -1 standing for a string's end]; a leaf is a tuple of equal strings.
    """
    root: list | tuple = (members[0],)
    for m in members[1:]:
        s, node = strings[m], root
        while isinstance(node, list):
            c = s[node[0]] if node[0] < len(s) else -1
            node = node[1].get(c) or next(iter(node[1].values()))
        leaf = strings[node[0]]
        depth = common_prefix(s, leaf)
        above, node = None, root
        while isinstance(node, list) and node[0] < depth:
            above = (node, s[node[0]])
            node = node[1][s[node[0]]]
        c = s[depth] if depth < len(s) else -1
        if isinstance(node, list) and node[0] == depth:
            node[1][c] = (*node[1].get(c, ()), m) if c == -1 else (m,)
            continue
        if len(s) == len(leaf) == depth:
            new: list | tuple = (*node, m)
        else:
            new = [depth, {leaf[depth] if depth < len(leaf) else -1: node, c: (m,)}]
        if above:
            above[0][1][above[1]] = new
        else:
            root = new
    order: list[int] = []
    todo = [root]
    while todo:
        node = todo.pop()
        if isinstance(node, list):
            todo += [node[1][c] for c in sorted(node[1], reverse=True)]
        else:
            order += node
    return order


def deep_shallow_sort(strings: list[bytes]) -> list[int]:
    """The order of ``strings``: multikey quicksort to a shallow depth, blind tries for what is still equal there."""
    order: list[int] = []
    todo = [(list(range(len(strings))), 0)]
    while todo:
        members, depth = todo.pop()
        if len(members) < 2:
            order += members
        elif depth >= SHALLOW:
            order += blind_trie(strings, members)
        else:
            heads = [strings[m][depth : depth + CHUNK] for m in members]
            pivot = heads[len(heads) // 2]
            equal = [m for m, h in zip(members, heads, strict=True) if h == pivot]
            todo.append(([m for m, h in zip(members, heads, strict=True) if h > pivot], depth))
            todo.append((equal, depth + CHUNK if len(pivot) == CHUNK else SHALLOW))
            todo.append(([m for m, h in zip(members, heads, strict=True) if h < pivot], depth))
    return order
