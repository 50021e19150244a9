import sys

from threatloom.cli import main

sys.exit(main())
