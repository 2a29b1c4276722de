import sys

from tradeloom.cli import main

sys.exit(main())
