"""Two-class Gini decision tree (depth 5, 32 bins) on LIBSVM points, 70/30 split.

    python -m tessera.jobs.decision_tree --input POINTS.libsvm --output OUT

Prints the learned tree, saves the model and reports accuracy and the confusion
matrix (label as actual, prediction as predicted).
"""

from __future__ import annotations

import sys

from tessera.jobs import classifiers as C
from tessera.jobs.common import out, parser, save_model, session, write_mode
from tessera.operators import ml as L
from tessera.sources.sinks import write_csv


def main(argv: list[str] | None = None) -> int:
    args = parser(__doc__.splitlines()[0]).parse_args(argv)
    spark = session(args, "decision-tree")
    train, test = C.load_split(spark, args.input, 0.3)
    model = L.decision_tree(5, 32, C.SEED).fit(train.persist())
    print(model.toDebugString)
    save_model(model, out(args, "model"), args)
    write_csv(L.tree_nodes(spark, out(args, "model")), out(args, "nodes"), mode=write_mode(args))
    scored = model.transform(test).persist()
    C.report_accuracy(scored, args.output, write_mode(args))
    C.report_confusion(scored, args.output, write_mode(args))
    return 0


if __name__ == "__main__":
    sys.exit(main())
