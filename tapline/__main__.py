import sys

from tapline.cli import main

sys.exit(main())
