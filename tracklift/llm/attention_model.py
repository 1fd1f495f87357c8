"""A small causal self-attention language model over subword ids, in numpy.

One attention layer reads a window of subwords and predicts the next one. Every subword of
the vocabulary can occur; the most frequent ones have a vector each, the others share one.
The output has two levels: first a class, which is a very frequent subword or a group of
less frequent ones, then the member of the group. The last subword of a word has an id of
its own, so a word's subwords also say where it ends.

All weights are rows of one table, so models trained on parts of a corpus are joined by
averaging each row over those that learned it.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np

SPLIT = r"""'(?:s|t|re|ve|m|ll|d)|\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+|\n|[^\S\n]+"""      # a line break ends each word
WINDOW = 32         # subwords that a prediction can look back on, itself included
STRIDE = 16         # subwords that each window scores
WIDTH = 32          # the last place of a hidden vector is always 1, so weights there are biases
SINGLE = 94         # subwords that are a class of their own
GROUPS = 32         # classes with members
MEMBERS = 128
KNOWN = SINGLE + GROUPS * MEMBERS
END, START = KNOWN + 1, KNOWN + 2       # symbols; 0 is any other subword
_CLASSES = SINGLE + GROUPS + 2
_BATCH = 64         # windows scored at a time
_TRAINED = 64       # windows in a training step

# Rows of the weight table.
_SIZES = {"own": START + 1, "query": WIDTH, "key": WIDTH, "value": WIDTH, "classes": _CLASSES,
          "members": GROUPS * MEMBERS, "distance": 1}
_ENDS = dict(zip(_SIZES, np.cumsum(list(_SIZES.values())).tolist()))
ROWS = sum(_SIZES.values())
_SIZES["projections"], _ENDS["projections"] = 3 * WIDTH, _ENDS["value"]     # query, key and value

_CLASS_OF = np.concatenate([[_CLASSES - 2], np.arange(SINGLE), SINGLE + np.arange(GROUPS * MEMBERS) // MEMBERS, [_CLASSES - 1, 0]])
_ONES = np.ones(_CLASSES, np.float32)
_GAP = np.maximum(np.arange(WINDOW)[:, None] - np.arange(WINDOW), 0)     # how far back each place is
_PAST = np.tri(WINDOW, dtype=np.float32)


@lru_cache(maxsize=1)
def _encoding(ranks: bytes):
    import tiktoken

    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=table, special_tokens={}), table[b"\n"]


def subwords(ranks: bytes, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Subword ids of all words end to end, and each word's start and the end."""
    encoding, newline = _encoding(ranks)
    ids = encoding.encode_to_numpy(b"\n".join([*words, b""]).decode("utf-8", "replace")).astype(np.int64)
    ends = np.flatnonzero(ids == newline)
    sizes = np.diff(ends, prepend=-1) - 1
    ids = np.delete(ids, ends)
    start = np.concatenate([[0], np.cumsum(sizes)])
    ids *= 2
    ids[start[1:] - 1] += 1
    return ids, start


def _sums(values: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct indices and the sum of the rows of each."""
    order = np.argsort(index.astype(np.uint16), kind="stable")      # symbols are small, which sorts faster
    index = index[order]
    new = np.append(True, index[1:] != index[:-1])
    sums = values[order[new]]
    # What occurs once needs no sum.
    often = ~(new & np.append(new[1:], True))
    if often.any():
        sums[often[new]] = np.add.reduceat(values[order[often]], np.flatnonzero(new[often]), axis=0)
    return index[new], sums


@dataclass
class AttentionModel:
    ranks: bytes
    symbol_of: np.ndarray           # symbol of each subword id
    rare_log: np.ndarray            # natural log of each id's share of symbol 0, 0 for known ids
    weights: np.ndarray             # ROWS vectors
    squares: np.ndarray             # sums of squared gradients, which slow down later steps
    uses: np.ndarray = field(default_factory=lambda: np.zeros(ROWS))    # how often a row was trained

    @staticmethod
    def new(ranks: bytes, counts: dict[int, int], seed: int = 7) -> "AttentionModel":
        """An untrained model for texts in which subwords occur ``counts`` times."""
        count = np.zeros(2 * _encoding(ranks)[0].n_vocab, np.int64)
        count[list(counts)] = list(counts.values())
        known = np.argsort(-count, kind="stable")[:KNOWN]
        symbol_of = np.zeros(len(count), np.int64)
        symbol_of[known] = np.arange(1, len(known) + 1)
        rare = np.where(symbol_of == 0, count + 1.0, 0.0)
        rare_log = np.where(symbol_of == 0, np.log(np.maximum(rare, 1) / max(1, rare.sum())), 0.0)
        weights = np.random.default_rng(seed).normal(0, 0.1, (ROWS, WIDTH)).astype(np.float32)
        model = AttentionModel(ranks, symbol_of, rare_log, weights, np.full((ROWS, WIDTH), 1e-6, np.float32))
        model.part("distance")[:] = 0
        # Outputs start from the plain shares.
        shares = np.append(count[known], np.zeros(KNOWN - len(known))) + 0.5
        classes = np.bincount(_CLASS_OF[1:KNOWN + 1], shares, _CLASSES) + 0.5
        model.part("classes")[:, -1] = np.log(classes / classes.sum())
        model.part("members")[:, -1] = np.log(shares[SINGLE:] / classes[_CLASS_OF[SINGLE + 1:KNOWN + 1]])
        return model

    @staticmethod
    def fit(ranks: bytes, texts: list[list[bytes]], steps: int = 1) -> "AttentionModel":
        """A model for a few texts at hand, each a list of words, learned in ``steps`` passes."""
        spelled = [subwords(ranks, words)[0] for words in texts]
        some, counts = np.unique(np.concatenate(spelled), return_counts=True)
        model = AttentionModel.new(ranks, dict(zip(some.tolist(), counts.tolist())))
        stream = np.concatenate([part for ids in spelled for part in ([START], model.symbol_of[ids], [END])])
        for turn in range(steps):
            model.train(stream, seed=turn)
        return model

    @property
    def end(self) -> int:
        """The symbol for the end of a text; those of subwords are below it."""
        return END

    def part(self, name: str, of: np.ndarray | None = None) -> np.ndarray:
        """The rows called ``name`` of the weights, or of a table like them."""
        return (self.weights if of is None else of)[_ENDS[name] - _SIZES[name]:_ENDS[name]]

    def _step(self, name: str, rows, gradient: np.ndarray, rate: float, uses) -> None:
        squares = self.part(name, self.squares)
        slower = gradient * gradient
        slower += squares[rows]
        squares[rows] = slower
        np.sqrt(slower, out=slower)
        np.divide(gradient, slower, out=slower)
        slower *= np.float32(rate)
        self.part(name)[rows] -= slower
        self.part(name, self.uses)[rows] += uses

    def train(self, symbols: np.ndarray, rate: float = 0.2, seed: int = 7) -> None:
        """Learn to predict every symbol of a stream of texts once; each text begins with ``START``."""
        n = (len(symbols) - 1) // WINDOW
        order = np.random.default_rng(seed).permutation(n) * WINDOW
        for i in range(0, n, _TRAINED):
            at = order[i:i + _TRAINED, None] + np.arange(WINDOW + 1)
            self._learn(symbols[at[:, :-1]], symbols[at[:, 1:]].ravel(), rate)

    def _learn(self, seen: np.ndarray, wanted: np.ndarray, rate: float) -> None:
        # Products are taken window by window: small matrices stay in the cache.
        side = self._side_by_side()
        own = self.part("own")[seen]
        qkv = own @ side
        q, k, v = (qkv[:, :, i:i + WIDTH] for i in range(0, 3 * WIDTH, WIDTH))
        scale = np.float32(1 / np.sqrt(WIDTH))
        q *= scale
        a = q @ np.ascontiguousarray(k.transpose(0, 2, 1))
        a += self.part("distance")[0][_GAP]
        np.exp(a, out=a)
        a *= _PAST
        a /= (a @ _ONES[:WINDOW])[:, :, None]
        h = a @ v
        h += own
        np.tanh(h, out=h)
        h[:, :, -1] = 1
        real = wanted != START              # where the next text starts is not predicted
        share = np.float32(1 / max(1, real.sum()))
        classes, target = self.part("classes"), _CLASS_OF[wanted]
        # Shares are left unscaled; the narrow vectors beside them are scaled instead.
        p = h @ np.ascontiguousarray(classes.T)
        np.exp(p, out=p)
        total = p @ _ONES
        p.reshape(-1, _CLASSES)[np.arange(len(wanted)), target] -= total.ravel()
        weight = (real.reshape(total.shape) * share / total)[:, :, None]
        dh = p @ classes
        dh *= weight
        by_class = (p.transpose(0, 2, 1) @ (h * weight)).sum(0)
        self._learn_members(h.reshape(-1, WIDTH), dh.reshape(-1, WIDTH), wanted, share, rate)
        self._step("classes", slice(None), by_class, rate, len(seen))
        dh *= 1 - h * h                     # nothing for the last place, which is always 1
        da = dh @ np.ascontiguousarray(v.transpose(0, 2, 1))
        da -= np.einsum("bij,bij->bi", da, a)[:, :, None]
        ds = np.multiply(a, da, out=da)
        back = np.empty_like(qkv)
        np.matmul(ds, k, out=back[:, :, :WIDTH])
        np.matmul(ds.transpose(0, 2, 1), q, out=back[:, :, WIDTH:2 * WIDTH])
        back[:, :, :WIDTH] *= scale
        np.matmul(a.transpose(0, 2, 1), dh, out=back[:, :, 2 * WIDTH:])
        turned = (own.transpose(0, 2, 1) @ back).sum(0)
        dh += back @ np.ascontiguousarray(side.T)
        self._step("projections", slice(None), turned.reshape(WIDTH, 3, WIDTH).swapaxes(0, 1).reshape(-1, WIDTH), rate, len(seen))
        by_gap = np.bincount(_GAP.ravel(), ds.sum(0).ravel(), WINDOW).astype(np.float32)
        self._step("distance", slice(None), by_gap[None], rate, len(seen))
        some, sums = _sums(dh.reshape(-1, WIDTH), seen.ravel())
        self._step("own", some, sums, rate, 1)

    def _side_by_side(self) -> np.ndarray:
        """The query, key and value weights as one matrix."""
        return self.part("projections").reshape(3, WIDTH, WIDTH).swapaxes(0, 1).reshape(WIDTH, -1)

    def _learn_members(self, h: np.ndarray, dh: np.ndarray, wanted: np.ndarray, share: np.float32, rate: float) -> None:
        """Learn which member of its group each wanted subword is, and add to the gradient ``dh`` of ``h``."""
        places, groups = _by_group(wanted)
        if not len(places):
            return
        members, mine = self.part("members"), h[places]
        p = np.empty((len(places), MEMBERS), np.float32)
        for inside, rows in groups:
            np.matmul(mine[rows], members[inside].T, out=p[rows])
        np.exp(p, out=p)
        total = p @ _ONES[:MEMBERS]
        p[np.arange(len(p)), (wanted[places] - SINGLE - 1) % MEMBERS] -= total
        weight = (share / total)[:, None]
        back, gradient, uses = np.empty_like(mine), np.zeros_like(members), np.zeros(len(members))
        mine *= weight
        for inside, rows in groups:
            np.matmul(p[rows], members[inside], out=back[rows])
            np.matmul(p[rows].T, mine[rows], out=gradient[inside])
            uses[inside] = rows.stop - rows.start
        back *= weight
        dh[places] += back
        for i in range(0, len(members), 4 * MEMBERS):       # pieces that stay in the cache
            some = slice(i, i + 4 * MEMBERS)
            self._step("members", some, gradient[some], rate, uses[some])

    def log_probabilities(self, symbols: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Natural log of the probability of each symbol given those before it in its text.

        ``start`` holds where each text starts in ``symbols``, and the end. Windows overlap,
        so each symbol is scored once and still sees at least ``WINDOW - STRIDE`` before it.
        """
        # Texts are laid out in blocks of STRIDE, each from a new block on. A window is a block
        # and the one before it, so that neighbours share their rows.
        sizes = np.diff(start)
        blocks = -(-sizes // STRIDE)
        first = STRIDE * (1 + np.cumsum(blocks) - blocks)
        place = np.repeat(first - start[:-1], sizes) + np.arange(len(symbols))
        seen = np.full(STRIDE * (1 + blocks.sum()), START)
        wanted = seen.copy()
        wanted[place] = symbols
        seen[1:] = wanted[:-1]
        seen[first[sizes > 0]] = START
        opens = np.zeros(blocks.sum() + 1, bool)
        opens[first[sizes > 0] // STRIDE] = True
        out = np.zeros(len(seen), np.float32)

        gap = np.arange(STRIDE, WINDOW)[:, None] - np.arange(WINDOW)
        distance = np.where(gap < 0, -np.inf, self.part("distance")[0][np.maximum(gap, 0)]).astype(np.float32)
        own = self.part("own")
        table = np.concatenate([own @ self._side_by_side(), own], axis=1)
        table[:, :WIDTH] /= np.float32(np.sqrt(WIDTH))
        classes = np.ascontiguousarray(self.part("classes").T)
        # Buffers are kept between batches: fresh memory costs more than the arithmetic.
        rows = np.empty(((_BATCH + 1) * STRIDE, 4 * WIDTH), np.float32)
        hidden = np.empty((_BATCH, STRIDE, WIDTH), np.float32)
        scores = np.empty((_BATCH, STRIDE, _CLASSES), np.float32)
        of_class, row = _CLASS_OF[wanted], np.arange(_BATCH * STRIDE)
        grouped = (wanted > SINGLE) & (wanted <= KNOWN)
        waiting, kept = [], 0               # predictions whose member is still to be scored
        for i in range(1, len(opens), _BATCH):
            n = min(_BATCH, len(opens) - i)
            here = slice(i * STRIDE, (i + n) * STRIDE)
            x = table.take(seen[here.start - STRIDE:here.stop], 0, out=rows[:(n + 1) * STRIDE], mode="clip")
            windows = np.lib.stride_tricks.as_strided(x, (n, WINDOW, 4 * WIDTH), (STRIDE * x.strides[0], *x.strides), writeable=False)
            q, k, v, mine = (windows[:, :, j:j + WIDTH] for j in range(0, 4 * WIDTH, WIDTH))
            a = q[:, STRIDE:] @ k.transpose(0, 2, 1)
            a += distance
            np.exp(a, out=a)
            a[opens[i:i + n], :, :STRIDE] = 0       # the block before belongs to another text
            h = np.matmul(a, v, out=hidden[:n])
            h /= (a @ _ONES[:WINDOW])[:, :, None]
            h += mine[:, STRIDE:]
            np.tanh(h, out=h)
            h[:, :, -1] = 1
            s = np.matmul(h, classes, out=scores[:n]).reshape(-1, _CLASSES)
            chosen = s[row[:len(s)], of_class[here]]
            np.exp(s, out=s)
            out[here] = chosen - np.log(s @ _ONES)
            some = np.flatnonzero(grouped[here])
            waiting.append((h.reshape(-1, WIDTH)[some], some + here.start))
            kept += len(some)
            if kept > 1 << 15 or i + n == len(opens):
                h, target = map(np.concatenate, zip(*waiting))
                out[target] += self._member_logs(h, wanted[target])
                waiting, kept = [], 0
        return out[place]

    def _member_logs(self, hidden: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        out = np.zeros(len(wanted), np.float32)
        places, groups = _by_group(wanted)
        member = (wanted[places] - SINGLE - 1) % MEMBERS
        for inside, rows in groups:
            s = hidden[places[rows]] @ self.part("members")[inside].T
            chosen = s[np.arange(len(s)), member[rows]]
            np.exp(s, out=s)
            out[places[rows]] = chosen - np.log(s @ _ONES[:MEMBERS])
        return out


def _by_group(wanted: np.ndarray) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
    """Places where a member of a group is wanted, group by group; and each group's members and places."""
    places = np.flatnonzero((wanted > SINGLE) & (wanted <= KNOWN))
    group = ((wanted[places] - SINGLE - 1) // MEMBERS).astype(np.uint8)
    ends = np.cumsum(np.bincount(group, minlength=GROUPS)).tolist()
    return places[np.argsort(group, kind="stable")], [
        (slice(g * MEMBERS, (g + 1) * MEMBERS), slice(a, b)) for g, (a, b) in enumerate(zip([0, *ends], ends)) if a < b]
