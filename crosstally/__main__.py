from crosstally.cli import main

raise SystemExit(main())
