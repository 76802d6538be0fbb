import os
from pathlib import Path

# Python workers import the package too, wherever the tests are started from.
root = str(Path(__file__).resolve().parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [root, os.environ.get("PYTHONPATH")]))
