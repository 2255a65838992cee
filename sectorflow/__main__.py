import sys

from sectorflow.cli import main

sys.exit(main())
