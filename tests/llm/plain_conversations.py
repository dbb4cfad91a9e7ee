"""Conversation repair and prefix trees in plain Python, for comparison."""

import hashlib


def cheapest(turns):
    """Cost, letters and repaired lines, by dynamic programming from the front
    over the least (cost, letters) of each last role."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}

    def inserted(best):
        for _ in range(3):
            for last, (cost, letters, lines) in list(best.items()):
                for new in follow[last].replace("s", ""):
                    better = (cost + 3, letters + "I", lines + [names[new] + ":"])
                    best[new] = min(best.get(new, better), better)
        return best

    best = {"": (0, "", [])}
    for role, text, fault in turns:
        best, new = inserted(best), {}
        for last, (cost, letters, lines) in best.items():
            found = [(last, (cost + 4, letters + "D", lines))]
            if fault < 2:
                if role[:1] in tuple(follow[last]):
                    found.append((role[:1], (cost + 3 * fault, letters + "K", lines + [f"{role}:{text}"])))
                for to in follow[last].replace("s", ""):
                    found.append((to, (cost + 3 * fault + 3, letters + "R", lines + [f"{names[to]}:{text}"])))
            for to, better in found:
                new[to] = min(new.get(to, better), better)
        best = new
    return min(v for k, v in inserted(best).items() if k in ("", "a"))


def tree_nodes(paths):
    """Nodes of the tree over ``{conv_id: ((role, text), ...)}``."""
    members, ends = {}, {}
    for c, path in paths.items():
        ends.setdefault(path, []).append(c)
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    children, leaves, saved = ({path: 0 for path in members} for _ in range(3))
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, convs in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(convs) - 1) * len(path[-1][1].encode()) if path else 0
    for path, convs in members.items():
        digest = hashlib.sha256(",".join(map(str, sorted(ends.get(path, [])))).encode()).hexdigest()
        above = min(members[path[:-1]]) if path else None
        yield (min(convs), len(path), above, len(convs), children[path], leaves[path], saved[path], digest)
